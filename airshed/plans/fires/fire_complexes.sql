-- uses: fire_pairs
with recursive links as materialized (
    select fod_id, other_fod_id from fire_pairs where distance_km <= 2
), reach (fod_id, origin) as (
    select fod_id, fod_id from fire_typed_load where start_date notnull and latitude notnull
    union
    select other_fod_id, origin from reach join links using (fod_id) where origin < other_fod_id
)
select fod_id, complex_id, count(*) over complex as complex_fires,
    coalesce(sum(acres) over complex, 0) as complex_acres,
    min(start_date) over complex as complex_start
from (select fod_id, min(origin) as complex_id from reach group by all)
join fire_typed_load using (fod_id)
window complex as (partition by complex_id)
