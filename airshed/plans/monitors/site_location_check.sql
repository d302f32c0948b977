-- uses: county_boxes
with positions as (
    select state_code, county_code, site_num, latitude, longitude, count(*) as row_count,
        case when trim(longitude) = 'NaN' then 'NaN'::float
            when regexp_full_match(longitude, '[-+ .eE0-9]+') then try_cast(longitude as float) end::double as x,
        case when trim(latitude) = 'NaN' then 'NaN'::float
            when regexp_full_match(latitude, '[-+ .eE0-9]+') then try_cast(latitude as float) end::double as y
    from (from daily_readings union all by name from hourly_readings)
    where state_code || county_code || site_num notnull
    group by state_code, county_code, site_num, latitude, longitude
), holders as (
    select x, y, stcountyfp
    from (select distinct x, y from positions)
    join county_boxes on x between west and east and y between south and north
    join county_edges using (stcountyfp)
    group by all
    having count(*) filter ((y1 > y) != (y2 > y) and x < x1 + (y - y1) / (y2 - y1) * (x2 - x1))
            % 2 = 1
        or bool_or((x2 - x1) * (y - y1) = (y2 - y1) * (x - x1)
            and (x - x1) * (x - x2) <= 0 and (y - y1) * (y - y2) <= 0)
)
select positions.* exclude (x, y), located_stcountyfp,
    case when x is null or y is null then 'no_position'
        when located_stcountyfp is null then 'outside'
        when located_stcountyfp = state_code || county_code then 'ok'
        else 'other_county' end as verdict
from positions
left join (select x, y, min(stcountyfp) as located_stcountyfp from holders group by all)
    using (x, y)
