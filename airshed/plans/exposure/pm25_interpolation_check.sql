-- uses: pm25_county_day, sites_near_counties
with estimates as (
    select stcountyfp, record_date, floor(min(km) / 25) * 25 as nearest_km_from,
        round(sum(level * weight) / sum(weight), 9) as estimate
    from sites_near_counties
    where site_county != stcountyfp
    group by stcountyfp, record_date
)
select year(record_date)::int as year, nearest_km_from, count(*) as county_days,
    avg(estimate - pm25) as mean_error, avg(abs(estimate - pm25)) as mean_abs_error,
    count(*) filter (is_high) as high_days,
    count(*) filter (is_high and estimate > 35) as found_high_days,
    count(*) filter (not is_high and estimate > 35) as false_high_days
from pm25_county_day
join estimates using (stcountyfp, record_date)
group by all
