"""Performance, risk and market analysis on top of closing prices, holdings and NAV history."""
