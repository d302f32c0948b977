-- Every report with its located county, and the key of its reported or else located name.
-- uses: fire_reverse_geocode
select w.*, g.county as located_name, g.state as located_state, g.stcountyfp as located_stcountyfp,
    coalesce(fips_name, g.county) as name,
    case when name is null then 'NA'
        when split_part(name, ' ', 2) in ('County', 'Parish', 'City', 'Municipio')
            then split_part(name, ' ', 1)
        else array_to_string(string_split(name, ' ')[1:2], ' ') end as county_key
from wildfires w
join fire_reverse_geocode g using (fod_id)
