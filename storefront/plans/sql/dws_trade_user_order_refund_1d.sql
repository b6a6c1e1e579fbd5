-- Per user and day: refund requests, units and amount (DuckDB).
with d as (select max(dt) as day from catalog_lines),
req as (
    with d as (select max(dt) as day from catalog_lines),
    re as (select distinct type, ts, data from db_changes where tbl = 'order_refund_info' and type in ('bootstrap-insert', 'insert')),
    r as (
      select *, json_extract_string(data, '$.id') as id,
             strftime(make_timestamp(ts * 1000000) + interval 8 hour, '%Y-%m-%d') as ts_day,
             row_number() over (partition by json_extract_string(data, '$.id') order by ts, data) as rn
      from re
    ),
    oe as (select distinct type, ts, data, old from db_changes where tbl = 'order_info'),
    boot as (
      select json_extract_string(data, '$.id') as order_id,
             arg_min(json_extract_string(data, '$.province_id'), (ts, data)) as province_id
      from oe where type = 'bootstrap-insert' group by 1
    ),
    moves as (
      select json_extract_string(data, '$.id') as order_id,
             strftime(make_timestamp(ts * 1000000) + interval 8 hour, '%Y-%m-%d') as day,
             arg_min(json_extract_string(data, '$.province_id'), (ts, data)) as province_id
      from oe
      where type = 'update' and coalesce(map_contains(old, 'order_status'), false)
        and json_extract_string(data, '$.order_status') = '1005'
      group by 1, 2
    ),
    dic as (
      select nullif(string_split(line, chr(9))[4], '') as parent, nullif(string_split(line, chr(9))[2], '') as code,
             min(nullif(string_split(line, chr(9))[3], '')) as name
      from catalog_lines, d where tbl = 'base_dic' and dt = d.day group by 1, 2
    )
    select r.id, json_extract_string(r.data, '$.user_id') as user_id, json_extract_string(r.data, '$.order_id') as order_id,
           json_extract_string(r.data, '$.sku_id') as sku_id,
           case when r.type = 'bootstrap-insert' then boot.province_id else moves.province_id end as province_id,
           strftime(try_cast(json_extract_string(r.data, '$.create_time') as timestamp), '%Y-%m-%d') as date_id,
           json_extract_string(r.data, '$.create_time') as create_time,
           json_extract_string(r.data, '$.refund_type') as refund_type_code, t.name as refund_type_name,
           json_extract_string(r.data, '$.refund_reason_type') as refund_reason_type_code, rs.name as refund_reason_type_name,
           json_extract_string(r.data, '$.refund_reason_txt') as refund_reason_txt,
           try_cast(json_extract_string(r.data, '$.refund_num') as bigint) as refund_num,
           try_cast(json_extract_string(r.data, '$.refund_amount') as decimal(16,2)) as refund_amount
    from r
    left join boot on boot.order_id = json_extract_string(r.data, '$.order_id')
    left join moves on moves.order_id = json_extract_string(r.data, '$.order_id') and moves.day = r.ts_day
    left join dic t on t.parent = '15' and t.code = json_extract_string(r.data, '$.refund_type')
    left join dic rs on rs.parent = '13' and rs.code = json_extract_string(r.data, '$.refund_reason_type')
    where r.rn = 1
)
select user_id, date_id as dt, count(*) as order_refund_count_1d, sum(refund_num) as order_refund_num_1d,
       cast(sum(refund_amount) as decimal(16,2)) as order_refund_amount_1d
from req, d where date_id <= d.day group by user_id, date_id
