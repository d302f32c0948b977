-- The hourly readings with their text read as numbers and times; null where it is unreadable.
select *,
    state_code || county_code as stcountyfp,
    case when regexp_full_match(date_local, '\d{4}-\d\d-\d\d') and date_local >= '0001'
        then try_cast(date_local as date) end as record_date,
    case when regexp_full_match(time_local, '([01]\d|2[0-3]):00')
        then record_date + to_hours(try_cast(time_local[1:2] as int)) end as sample_time,
    case when regexp_full_match(sample_measurement, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
        and isfinite(try_cast(sample_measurement as double)) then try_cast(sample_measurement as double) end as value,
    case when regexp_full_match(latitude, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
        and isfinite(try_cast(latitude as double)) then try_cast(latitude as double) end as lat,
    case when regexp_full_match(longitude, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
        and isfinite(try_cast(longitude as double)) then try_cast(longitude as double) end as lon
from hourly_readings
