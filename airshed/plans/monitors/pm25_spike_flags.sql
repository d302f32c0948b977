-- uses: pm25_samples
with shifted as (
    select * exclude (sample_time), sample_time + to_hours(shift) as sample_time
    from pm25_samples, unnest([-3, -2, -1, 1, 2, 3]) shifts(shift)
)
select state_code, county_code, site_num, parameter_code, poc, sample_time, own.sample_value,
    count(*)::int as neighbours, median(shifted.sample_value) as local_median,
    round(own.sample_value - local_median, 9) as excess
from pm25_samples own
join shifted using (state_code, county_code, site_num, parameter_code, poc, sample_time)
group by state_code, county_code, site_num, parameter_code, poc, sample_time, own.sample_value
having neighbours >= 4 and excess > 100
