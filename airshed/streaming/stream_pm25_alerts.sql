-- uses: typed_hourly
with hours as (
    select state_code, county_code, site_num, sample_time, max(value) as pm25,
        lag(sample_time) over (partition by state_code, county_code, site_num order by sample_time)
            as previous
    from typed_hourly
    where parameter_code in ('88101', '88502')
        and stcountyfp || site_num notnull and sample_time notnull and value > 35
    group by state_code, county_code, site_num, sample_time
), numbered as (
    select *, count(*) filter (sample_time > previous + interval 2 hour)
        over (partition by state_code, county_code, site_num order by sample_time) as spell
    from hours
)
select state_code, county_code, site_num, min(sample_time) as first_hour,
    max(sample_time) as last_hour, count(*) as high_hours, max(pm25) as peak_pm25
from numbered
group by state_code, county_code, site_num, spell
having high_hours >= 3
