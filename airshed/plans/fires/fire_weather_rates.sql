-- uses: county_day_wide, fire_typed_load, fire_reverse_geocode
with located as (
    select fod_id, stcountyfp, start_date as record_date, is_large, acres as size
    from fire_typed_load join fire_reverse_geocode using (fod_id)
)
select floor(temperature / 5)::bigint * 5::double as temperature_from,
    floor(humidity / 20)::bigint * 20::double as humidity_from,
    count(distinct (stcountyfp, record_date)) as county_days,
    count(distinct (stcountyfp, record_date)) filter (fod_id notnull) as days_with_fire,
    count(fod_id) as fires, count(*) filter (is_large) as large_fires,
    coalesce(sum(size), 0) as acres, days_with_fire / county_days as fire_chance
from county_day_wide
left join located using (stcountyfp, record_date)
where temperature notnull and humidity notnull
group by temperature_from, humidity_from
