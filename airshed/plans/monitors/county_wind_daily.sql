-- uses: hourly_revision_upsert
with means as (
    select state_code || county_code as stcountyfp, sample_time::date as record_date,
        count(*) as pairs, avg(s.sample_value) as mean_speed,
        avg(s.sample_value * sin(radians(d.sample_value))) as east,
        avg(s.sample_value * cos(radians(d.sample_value))) as north
    from hourly_revision_upsert s
    join hourly_revision_upsert d using (state_code, county_code, site_num, poc, sample_time)
    where s.parameter_code = '70201' and s.sample_value >= 0
        and d.parameter_code = '70202' and d.sample_value between 0 and 360
    group by all
)
select stcountyfp, record_date, pairs, mean_speed,
    round(sqrt(east ** 2 + north ** 2), 9) as vector_speed,
    case when vector_speed >= 0.000001
        then round((degrees(atan2(east, north)) + 360) % 360, 9) % 360 end as wind_direction
from means
