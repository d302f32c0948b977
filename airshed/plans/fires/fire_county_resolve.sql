-- uses: named_fires
with texts as (
    select unnest([state, countyname]) as text from zip_counties
    union
    select unnest([state, fips_name]) from wildfires
), folds as (
    select text, regexp_replace(trim(lower(nfc_normalize(text)), ' '), ' +', ' ', 'g') as folded,
        regexp_replace(
            folded,
            ' (county|parish|city|municipio|borough|municipality|census area|city and borough)$',
            ''
        ) as name_key
    from texts
), counties as (
    select s.folded, n.name_key, count(distinct stcountyfp) as codes, min(stcountyfp) as code
    from zip_counties
    join folds s on s.text = state
    join folds n on n.text = countyname
    group by all
)
select fod_id, if(codes = 1, code, located_stcountyfp) as stcountyfp,
    case when codes = 1 then 'name' when located_stcountyfp notnull then 'location'
        else 'unresolved' end as method,
    coalesce(codes, 0) as candidates
from named_fires
left join folds s on s.text = state
left join folds n on n.text = fips_name
left join counties c on c.folded = s.folded and c.name_key = n.name_key
where fire_size_class not in ('A', 'B', 'C')
