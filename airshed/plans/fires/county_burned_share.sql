-- uses: fire_typed_load, fire_reverse_geocode
with areas as (
    select stcountyfp,
        6371 ** 2 / 2 * sum(radians(x1) * cos(radians(y1)) * radians(y2)
            - radians(x2) * cos(radians(y2)) * radians(y1)) as area_km2
    from county_edges
    group by all
)
select stcountyfp, year(start_date)::int as year, count(*) as fires,
    coalesce(sum(acres), 0) * 0.0040468564224 as burned_km2, area_km2,
    burned_km2 / nullif(area_km2, 0) as burned_share
from fire_typed_load
join fire_reverse_geocode using (fod_id)
join areas using (stcountyfp)
where start_date notnull
group by stcountyfp, year(start_date), area_km2
