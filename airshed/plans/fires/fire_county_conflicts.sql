-- uses: named_fires, county_lookup_build
select fod_id, min(stcountyfp) as named_stcountyfp, located_stcountyfp,
    located_state != state as other_state
from named_fires
join county_lookup_build using (state, county_key)
where fips_name notnull and stcountyfp notnull and located_stcountyfp notnull
group by all
having not bool_or(stcountyfp = located_stcountyfp)
