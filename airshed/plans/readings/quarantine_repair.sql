-- uses: judged_readings, site_location_history
with mended as (
    select * replace (
            if(regexp_full_match(state_code, '\d'), '0' || state_code, state_code) as state_code,
            if(regexp_full_match(county_code, '\d\d?'), lpad(county_code, 3, '0'), county_code)
                as county_code,
            if(regexp_full_match(measure, '[+-]?\d+,\d+'),
                try_cast(replace(measure, ',', '.') as double), value) as value,
            if(regexp_full_match(coalesce(first_max_value, sample_measurement), '[+-]?\d+,\d+'),
                0, peak) as peak,
            if(regexp_full_match(date_local, '\d\d?/\d\d?/\d{4}') and date_local not like '%/0000',
                try_strptime(date_local, '%m/%d/%Y')::date, record_date) as record_date
        ),
        coalesce(abs(lat) <= 90 and abs(lon) <= 180, false) as had_position
    from judged_readings
    where verdict != 'ok'
)
select cadence, source_file, m.state_code, m.county_code, m.site_num, parameter_code, poc,
    coalesce(record_date::varchar, date_local) as date_local, time_local,
    if(had_position, lat, h.latitude) as latitude, if(had_position, lon, h.longitude) as longitude,
    value, verdict as old_verdict,
    case when m.state_code || m.county_code || m.site_num || parameter_code is null
            then 'missing_key'
        when m.state_code || m.county_code not in (
            select stcountyfp from zip_counties where stcountyfp notnull
        ) then 'unknown_county'
        when record_date is null or cadence = 'hourly'
            and not regexp_full_match(coalesce(time_local, ''), '([01]\d|2[0-3]):00') then 'bad_time'
        when not had_position and h.latitude is null then 'bad_position'
        when value is null or peak is null then 'bad_value'
        else 'ok' end as verdict
from mended m
left join site_location_history h
    on h.state_code = m.state_code and h.county_code = m.county_code and h.site_num = m.site_num
    and record_date >= valid_from and record_date < coalesce(valid_to, 'infinity')
