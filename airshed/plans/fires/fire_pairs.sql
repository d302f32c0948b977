-- Every two fires that started at most a day apart, both ways, with their distance.
-- uses: fire_typed_load
select a.fod_id, b.fod_id as other_fod_id, abs(shift) as days_apart,
    2 * 6371 * asin(least(1, sqrt(
        sin(radians(b.latitude - a.latitude) / 2) ** 2
        + cos(radians(a.latitude)) * cos(radians(b.latitude))
        * sin(radians(b.longitude - a.longitude) / 2) ** 2))) as distance_km,
    nullif(upper(trim(a.fire_name, ' ')), '') = upper(trim(b.fire_name, ' ')) as same_name
from (select *, unnest([-1, 0, 1]) as shift from fire_typed_load) a
join fire_typed_load b on b.start_date = a.start_date + shift
where a.latitude notnull and b.latitude notnull and a.fod_id != b.fod_id
