calendar as (
    select day::date as trade_date
    from generate_series(date '1900-01-01', date '2100-12-31', interval 1 day) days(day)
    where isodow(day) < 6 and strftime(day, '%m-%d') not in
        ('01-01', '01-06', '03-25', '05-01', '08-15', '10-28', '12-25', '12-26')
)
