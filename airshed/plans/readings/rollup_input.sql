-- Both kinds of readings as the rollup sees them: keys as text, and numbers as 32-bit floats.
with readings as (
    select 'daily' as cadence, arithmetic_mean as mean_text, first_max_value as max_text, *
    from daily_readings
    union all by name
    select 'hourly' as cadence, sample_measurement as mean_text, sample_measurement as max_text, *
    from hourly_readings
)
select cadence, category, parameter_code as pcode, date_local as record_date,
    coalesce(state_code, '*') || coalesce(county_code, '*') as stcountyfp,
    state_code, county_code, state_name, county_name, site_num,
    sample_duration, event_type, landed_at,
    case when trim(latitude) = 'NaN' then 'NaN'::float
        when regexp_full_match(latitude, '[-+ .eE0-9]+') then try_cast(latitude as float) end as lat,
    case when trim(longitude) = 'NaN' then 'NaN'::float
        when regexp_full_match(longitude, '[-+ .eE0-9]+') then try_cast(longitude as float) end as lon,
    case when trim(mean_text) = 'NaN' then 'NaN'::float
        when regexp_full_match(mean_text, '[-+ .eE0-9]+') then try_cast(mean_text as float) end as mean_value,
    case when trim(max_text) = 'NaN' then 'NaN'::float
        when regexp_full_match(max_text, '[-+ .eE0-9]+') then try_cast(max_text as float) end as max_value
from readings
