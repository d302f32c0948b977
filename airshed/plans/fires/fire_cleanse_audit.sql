-- uses: fire_cleanse
select (select count(*) from wildfires) as all_fires,
    count(*) as large_fires,
    count(fips_name) as with_county,
    count(*) filter (fips_name is null) as missing_county,
    count(*) filter (fips_name is null and located_name != 'NA') as fetched,
    count(*) filter (fips_name is null and located_name = 'ERROR') as geocode_errors,
    (select count(distinct fod_id) from fire_cleanse) as matched_fires,
    (select count(*) from fire_cleanse) as output_rows
from named_fires
where fire_size_class not in ('A', 'B', 'C')
