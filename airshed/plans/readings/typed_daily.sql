-- The daily readings with their text read as numbers and dates; null where it is unreadable.
select *,
    state_code || county_code as stcountyfp,
    case when regexp_full_match(date_local, '\d{4}-\d\d-\d\d') and date_local >= '0001'
        then try_cast(date_local as date) end as record_date,
    case when regexp_full_match(arithmetic_mean, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
        and isfinite(try_cast(arithmetic_mean as double)) then try_cast(arithmetic_mean as double) end as value,
    case when regexp_full_match(first_max_value, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
        and isfinite(try_cast(first_max_value as double)) then try_cast(first_max_value as double) end as peak,
    case when regexp_full_match(latitude, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
        and isfinite(try_cast(latitude as double)) then try_cast(latitude as double) end as lat,
    case when regexp_full_match(longitude, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
        and isfinite(try_cast(longitude as double)) then try_cast(longitude as double) end as lon
from daily_readings
