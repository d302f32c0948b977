-- Each site's daily PM2.5, once for every county whose centre is at most 100 km away.
-- uses: daily_measurements, county_boxes
with points as (
    select state_code, county_code, site_num, lat, lon, record_date, avg(value) as level
    from daily_measurements
    where parameter_code in ('88101', '88502') and site_num notnull
        and abs(lat) <= 90 and abs(lon) <= 180
    group by all
), near as materialized (
    select lat, lon, stcountyfp,
        2 * 6371 * asin(least(1, sqrt(
            sin(radians(latitude - lat) / 2) ** 2
            + cos(radians(lat)) * cos(radians(latitude))
            * sin(radians(longitude - lon) / 2) ** 2))) as km
    from (select distinct lat, lon from points), county_boxes
    where km <= 100
)
select stcountyfp, record_date, state_code || county_code as site_county, level, km,
    1 / greatest(km, 1) ** 2 as weight
from points
join near using (lat, lon)
