-- uses: fire_cleanse
select fod_id, state, fips_name, coalesce(n, 0) as matches,
    case when matches > 1 then 'ambiguous'
        when fire_size_class is null then 'no_class'
        when fips_name is null and located_name = 'NA' then 'no_coordinates'
        when fips_name is null and located_name = 'ERROR' then 'outside_counties'
        when state in (select state from zip_counties) then 'unknown_county'
        else 'unknown_state' end as reason
from named_fires
left join (select fod_id::bigint as fod_id, count(*) as n from fire_cleanse group by all)
    using (fod_id)
where coalesce(fire_size_class, '') not in ('A', 'B', 'C') and matches != 1
