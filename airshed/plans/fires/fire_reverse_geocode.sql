-- A shape holds a point whose eastward ray crosses an odd number of its edges, or that is on one.
-- uses: county_boxes
with points as (
    select fod_id,
        case when trim(longitude) = 'NaN' then 'NaN'::float
            when regexp_full_match(longitude, '[-+ .eE0-9]+') then try_cast(longitude as float) end::double as x,
        case when trim(latitude) = 'NaN' then 'NaN'::float
            when regexp_full_match(latitude, '[-+ .eE0-9]+') then try_cast(latitude as float) end::double as y
    from wildfires
), holders as (
    select fod_id, stcountyfp
    from points
    join county_boxes on x between west and east and y between south and north
    join county_edges using (stcountyfp)
    group by all
    having count(*) filter ((y1 > y) != (y2 > y) and x < x1 + (y - y1) / (y2 - y1) * (x2 - x1))
            % 2 = 1
        or bool_or((x2 - x1) * (y - y1) = (y2 - y1) * (x - x1)
            and (x - x1) * (x - x2) <= 0 and (y - y1) * (y - y2) <= 0)
)
select fod_id, if(x is null or y is null, 'NA', coalesce(county, 'ERROR')) as county,
    state, stcountyfp
from points
left join (select fod_id, min(stcountyfp) as stcountyfp from holders group by all) using (fod_id)
left join county_shapes using (stcountyfp)
