-- Each high county day with each recent large fire within 100 km of the county's centre.
-- uses: pm25_county_day, fire_typed_load, county_boxes
select stcountyfp, record_date, pm25, coalesce(pop, 0) as pop, fod_id,
    2 * 6371 * asin(least(1, sqrt(
        sin(radians(f.latitude - c.latitude) / 2) ** 2
        + cos(radians(c.latitude)) * cos(radians(f.latitude))
        * sin(radians(f.longitude - c.longitude) / 2) ** 2))) as km,
    radians(f.longitude - c.longitude) as eastward,
    degrees(atan2(
        sin(eastward) * cos(radians(f.latitude)),
        cos(radians(c.latitude)) * sin(radians(f.latitude))
            - sin(radians(c.latitude)) * cos(radians(f.latitude)) * cos(eastward)
    )) as bearing
from pm25_county_day
join county_boxes c using (stcountyfp)
left join county_population using (stcountyfp)
join fire_typed_load f on start_date between record_date - 7 and record_date
where is_high and is_large and f.latitude notnull and km <= 100
