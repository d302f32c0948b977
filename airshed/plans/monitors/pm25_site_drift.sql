-- uses: daily_measurements
with site_days as (
    select state_code, county_code, site_num, record_date, round(avg(value), 9) as level
    from daily_measurements
    where parameter_code in ('88101', '88502') and site_num notnull
    group by all
), compared as (
    select *, avg(level) over (
        partition by state_code, county_code, record_date
        rows between unbounded preceding and unbounded following exclude current row) as peers
    from site_days
), quarters as (
    select state_code, county_code, site_num,
        date_trunc('quarter', record_date)::date as quarter_start, count(*) as days,
        round(avg(level), 9) as pm25, round(avg(peers), 9) as peer_pm25
    from compared
    where peers notnull
    group by all
    having days >= 5 and peer_pm25 > 0
)
select *, pm25 / peer_pm25 - 1 as bias,
    round(bias - lag(bias) over (
        partition by state_code, county_code, site_num order by quarter_start), 9) as bias_change,
    coalesce(abs(bias_change) > 0.25, false) as is_drifting
from quarters
