-- uses: typed_hourly
select state_code, county_code, site_num, parameter_code, poc, sample_time,
    value as sample_value, landed_at, count(distinct landed_at) over same_hour as deliveries
from typed_hourly
where stcountyfp || site_num || parameter_code || poc notnull and sample_time notnull
window same_hour as (
    partition by state_code, county_code, site_num, parameter_code, poc, sample_time
)
qualify row_number() over (same_hour order by landed_at desc, value desc nulls last) = 1
