-- uses: named_fires, fire_typed_load, county_lookup_build
select f.fod_id::varchar as fod_id, f.fire_name, fire_year, discovery_doy,
    coalesce(t.start_date::varchar, 'NA') as start_date, stat_cause_descr, fire_size,
    fire_size_class, f.latitude, f.longitude, countyname, stcountyfp, f.state
from named_fires f
join county_lookup_build using (state, county_key)
join fire_typed_load t using (fod_id)
where t.is_large and (fips_name notnull or located_name != 'NA')
