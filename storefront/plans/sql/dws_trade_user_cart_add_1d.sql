-- Per user and day: cart additions and units (DuckDB).
with d as (select max(dt) as day from catalog_lines),
adds as (
    with d as (select max(dt) as day from catalog_lines),
    e as (select distinct type, ts, data, old from db_changes where tbl = 'cart_info' and ts is not null),
    x as (
      select type, data,
             strftime(make_timestamp(ts * 1000000) + interval 8 hour, '%Y-%m-%d %H:%M:%S') as change_time,
             strftime(make_timestamp(ts * 1000000) + interval 8 hour, '%Y-%m-%d') as change_day,
             try_cast(json_extract_string(data, '$.sku_num') as bigint) as new_num,
             try_cast(old['sku_num'] as bigint) as old_num,
             coalesce(map_contains(old, 'sku_num'), false) as num_changed
      from e
    ),
    y as (
      select data,
             case when type = 'bootstrap-insert' then json_extract_string(data, '$.create_time') else change_time end as t,
             case when type in ('bootstrap-insert', 'insert') then new_num
                  when type = 'update' and num_changed and new_num - old_num > 0 then new_num - old_num end as num
      from x, d where change_day <= d.day
    ),
    dic as (
      select nullif(string_split(line, chr(9))[2], '') as code, min(nullif(string_split(line, chr(9))[3], '')) as name
      from catalog_lines, d
      where tbl = 'base_dic' and dt = d.day and nullif(string_split(line, chr(9))[4], '') = '24'
      group by 1
    )
    select json_extract_string(data, '$.id') as id, json_extract_string(data, '$.user_id') as user_id,
           json_extract_string(data, '$.sku_id') as sku_id, strftime(try_cast(t as timestamp), '%Y-%m-%d') as date_id,
           t as create_time, json_extract_string(data, '$.source_id') as source_id,
           json_extract_string(data, '$.source_type') as source_type_code, dic.name as source_type_name, num as sku_num
    from y left join dic on dic.code = json_extract_string(data, '$.source_type')
    where num is not null
)
select user_id, date_id as dt, count(*) as cart_add_count_1d, sum(sku_num) as cart_add_num_1d
from adds, d where date_id <= d.day group by user_id, date_id
