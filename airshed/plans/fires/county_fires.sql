-- Each cleansed fire once per county code, typed.
-- uses: fire_cleanse
select distinct t.fod_id, c.stcountyfp, t.state, t.start_date, t.size_class, t.cause,
    coalesce(t.acres, 0) as acres
from fire_cleanse c
join fire_typed_load t on t.fod_id = c.fod_id::bigint
where c.stcountyfp notnull
