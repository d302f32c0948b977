-- uses: fire_typed_load
with totals as (
    select 'year' || if(grouping(state), '', '_state') || if(grouping(cause), '', '_cause')
            as level,
        year(start_date)::int as year, state, cause,
        count(*) as fires, count(*) filter (is_large) as large_fires,
        coalesce(sum(acres), 0) as acres, median(acres) as median_acres
    from fire_typed_load
    where start_date notnull
    group by year(start_date), cube (state, cause)
)
select t.*, t.fires - p.fires as fires_change
from totals t
left join totals p on p.level = t.level and p.year = t.year - 1
    and p.state is not distinct from t.state and p.cause is not distinct from t.cause
