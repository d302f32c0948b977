with parsed as (
    select *,
        try_cast(regexp_extract(fire_year, '^ *([+-]?\d+)(\.\d*)? *$', 1) as int) as y,
        try_cast(regexp_extract(discovery_doy, '^ *([+-]?\d+)(\.\d*)? *$', 1) as int) as found,
        try_cast(regexp_extract(cont_doy, '^ *([+-]?\d+)(\.\d*)? *$', 1) as int) as contained,
        case when regexp_full_match(fire_size, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
            and isfinite(try_cast(fire_size as double)) then try_cast(fire_size as double) end as size,
        case when regexp_full_match(latitude, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
            and isfinite(try_cast(latitude as double)) then try_cast(latitude as double) end as lat,
        case when regexp_full_match(longitude, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
            and isfinite(try_cast(longitude as double)) then try_cast(longitude as double) end as lon
    from wildfires
), dated as (
    select *,
        case when y between 1 and 9999 and found between -4000000 and 4000000
            then make_date(y, 1, 1) + (found - 1) end as discovery,
        case when year(discovery) between 1 and 9999 then discovery end as start_date
    from parsed
), ended as (
    select *,
        case when contained between 1 and 366 then list_min(list_filter(
            [make_date(year(start_date), 1, 1) + (contained - 1),
                make_date(year(start_date) + 1, 1, 1) + (contained - 1)],
            lambda day: day >= start_date and year(day) <= 9999
        )) end as end_date
    from dated
)
select fod_id, fire_name, state, stat_cause_descr as cause, fire_size_class as size_class,
    coalesce(fire_size_class not in ('A', 'B', 'C'), false) as is_large, start_date, end_date,
    case when size >= 0 then size end as acres,
    case when abs(lat) <= 90 and abs(lon) <= 180 then lat end as latitude,
    case when abs(lat) <= 90 and abs(lon) <= 180 then lon end as longitude
from ended
