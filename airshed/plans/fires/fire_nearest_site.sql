-- uses: fire_typed_load, daily_measurements
with fires as (
    select * from fire_typed_load where is_large and start_date notnull and latitude notnull
), sites as (
    select distinct state_code, county_code, site_num, lat, lon, last_day(record_date) as month
    from daily_measurements
    where parameter_code in ('88101', '88502') and site_num notnull
        and abs(lat) <= 90 and abs(lon) <= 180
), nearest as (
    select distinct on (fod_id) fod_id, state_code, county_code, site_num,
        2 * 6371 * asin(least(1, sqrt(
            sin(radians(lat - latitude) / 2) ** 2
            + cos(radians(latitude)) * cos(radians(lat))
            * sin(radians(lon - longitude) / 2) ** 2))) as distance_km
    from fires
    join sites on month = last_day(start_date)
    where distance_km <= 150
    order by distance_km, state_code, county_code, site_num
)
select fod_id, state_code, county_code, site_num, distance_km
from fires
left join nearest using (fod_id)
