-- uses: daily_measurements
with site_days as (
    select state_code, county_code, site_num, record_date,
        round(avg(value) filter (parameter_code = '88502'), 9) as x,
        round(avg(value) filter (parameter_code = '88101'), 9) as y
    from daily_measurements
    where site_num notnull
    group by all
    having x notnull and y notnull
), lines as (
    select state_code, regr_slope(y, x) as slope, regr_intercept(y, x) as intercept
    from site_days
    group by all
    having count(*) >= 30 and count(distinct x) > 1
)
select state_code, count(*) as pairs, slope, intercept,
    sqrt(avg((y - intercept - slope * x) ** 2)) as rmse, sqrt(avg((y - x) ** 2)) as raw_rmse
from site_days
left join lines using (state_code)
group by all
