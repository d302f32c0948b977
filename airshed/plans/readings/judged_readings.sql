-- Both kinds of readings, each with the first check that it fails.
-- uses: typed_readings
select *,
    case when stcountyfp is null or site_num is null or parameter_code is null
            then 'missing_key'
        when stcountyfp not in (select stcountyfp from zip_counties where stcountyfp notnull)
            then 'unknown_county'
        when record_date is null or (cadence = 'hourly' and sample_time is null)
            then 'bad_time'
        when lat is null or lon is null or abs(lat) > 90 or abs(lon) > 180
            then 'bad_position'
        when value is null or peak is null then 'bad_value'
        else 'ok' end as verdict
from typed_readings
