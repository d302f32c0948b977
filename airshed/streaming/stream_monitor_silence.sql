-- uses: typed_hourly
select state_code, county_code, site_num, parameter_code, poc, count(*) as samples,
    max(sample_time) as last_sample_time, max(landed_at) as last_landed_at,
    ((max(last_sample_time) over ())::date - last_sample_time::date)::int as silent_days,
    silent_days > 30 as is_silent
from typed_hourly
where parameter_code in ('88101', '88502') and stcountyfp notnull and site_num notnull
    and poc notnull and sample_time notnull and value notnull
group by state_code, county_code, site_num, parameter_code, poc
