-- uses: fire_typed_load
with days as (
    select *, unnest(generate_series(0, coalesce(end_date - start_date, 0)))::int as age
    from fire_typed_load
    where start_date notnull
)
select state, start_date + age as active_date, count(*) as active_fires,
    count(*) filter (is_large) as active_large_fires, count(*) filter (age = 0) as new_fires,
    coalesce(sum(acres), 0) as active_acres
from days
group by all
