-- uses: pm25_county_day, fire_days
with blind as (
    select stcountyfp, count(*) as fire_days, count(*) - count(pm25) as blind_days
    from fire_days
    left join pm25_county_day using (stcountyfp, record_date)
    group by all
), sites as (
    select distinct lat, lon
    from daily_measurements
    where parameter_code in ('88101', '88502') and site_num notnull
        and abs(lat) <= 90 and abs(lon) <= 180
), nearest as (
    select stcountyfp,
        min(2 * 6371 * asin(least(1, sqrt(
            sin(radians(latitude - lat) / 2) ** 2
            + cos(radians(lat)) * cos(radians(latitude))
            * sin(radians(longitude - lon) / 2) ** 2)))) as km
    from sites, county_boxes
    group by all
)
select stcountyfp, state, county, fire_days, blind_days, coalesce(p.pop, 0) as pop,
    blind_days * coalesce(p.pop, 0) as blind_person_days,
    case when km <= 150 then km end as nearest_site_km,
    (rank() over (partition by state order by blind_person_days desc))::int as state_rank
from blind
join county_shapes using (stcountyfp)
left join county_population p using (stcountyfp)
left join nearest using (stcountyfp)
where blind_days > 0
