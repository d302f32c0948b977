-- uses: daily_measurements
with instruments as (
    select state_code, county_code, site_num, parameter_code, record_date, poc,
        round(avg(value), 9) as level
    from daily_measurements
    where site_num notnull and poc notnull
    group by all
), site_days as (
    select state_code, county_code, site_num, parameter_code, record_date,
        var_samp(level) / avg(level) ** 2 as squared_variation, max(level) - min(level) as gap
    from instruments
    where level > 0
    group by all
    having count(*) > 1
)
select state_code, county_code, site_num, parameter_code, year(record_date)::int as year,
    count(*) as days, round(sqrt(avg(squared_variation)), 9) as variation,
    max(gap) as largest_gap, variation <= 0.1 as meets_goal
from site_days
group by state_code, county_code, site_num, parameter_code, year(record_date)
