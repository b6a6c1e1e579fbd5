-- Per user, SKU and day: refund requests, units and amount with SKU names (DuckDB).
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
),
sku as (
    with d as (select max(dt) as day from catalog_lines),
    snap as (select tbl, string_split(line, chr(9)) as f from catalog_lines, d where dt = d.day),
    sku as (
      select nullif(f[1], '') as id, arg_min(f, (-len(list_filter(f[1:11], lambda x: x <> '')), f)) as f from snap where tbl = 'sku_info' and nullif(f[1], '') is not null group by 1
    ),
    spu as (select nullif(f[1], '') as id, min(nullif(f[2], '')) as spu_name from snap where tbl = 'spu_info' group by 1),
    c3 as (select nullif(f[1], '') as id, arg_min((nullif(f[2], ''), nullif(f[3], '')), (-len(list_filter(f[2:3], lambda x: x <> '')), nullif(f[2], ''), nullif(f[3], ''))) as v from snap where tbl = 'base_category3' group by 1),
    c2 as (select nullif(f[1], '') as id, arg_min((nullif(f[2], ''), nullif(f[3], '')), (-len(list_filter(f[2:3], lambda x: x <> '')), nullif(f[2], ''), nullif(f[3], ''))) as v from snap where tbl = 'base_category2' group by 1),
    c1 as (select nullif(f[1], '') as id, min(nullif(f[2], '')) as name from snap where tbl = 'base_category1' group by 1),
    tm as (select nullif(f[1], '') as id, min(nullif(f[2], '')) as tm_name from snap where tbl = 'base_trademark' group by 1),
    attrs as (
      select nullif(f[4], '') as sku_id,
             list_sort(list(distinct {'attr_id': nullif(f[2], ''), 'value_id': nullif(f[3], ''),
                                      'attr_name': nullif(f[5], ''), 'value_name': nullif(f[6], '')}), 'ASC', 'NULLS FIRST') as sku_attr_values
      from snap where tbl = 'sku_attr_value' group by 1
    ),
    sales as (
      select nullif(f[2], '') as sku_id,
             list_sort(list(distinct {'sale_attr_id': nullif(f[5], ''), 'sale_attr_value_id': nullif(f[4], ''),
                                      'sale_attr_name': nullif(f[6], ''), 'sale_attr_value_name': nullif(f[7], '')}), 'ASC', 'NULLS FIRST') as sku_sale_attr_values
      from snap where tbl = 'sku_sale_attr_value' group by 1
    )
    select sku.id, try_cast(nullif(f[3], '') as decimal(16,2)) as price, nullif(f[4], '') as sku_name,
           nullif(f[5], '') as sku_desc, try_cast(nullif(f[6], '') as decimal(16,2)) as weight,
           case f[10] when '1' then true when '0' then false end as is_sale,
           nullif(f[2], '') as spu_id, spu.spu_name, nullif(f[8], '') as category3_id, c3.v[1] as category3_name,
           c3.v[2] as category2_id, c2.v[1] as category2_name, c2.v[2] as category1_id, c1.name as category1_name,
           nullif(f[7], '') as tm_id, tm.tm_name, attrs.sku_attr_values, sales.sku_sale_attr_values,
           nullif(f[11], '') as create_time
    from sku
    left join spu on spu.id = nullif(f[2], '')
    left join c3 on c3.id = nullif(f[8], '')
    left join c2 on c2.id = c3.v[2]
    left join c1 on c1.id = c2.v[2]
    left join tm on tm.id = nullif(f[7], '')
    left join attrs on attrs.sku_id = sku.id
    left join sales on sales.sku_id = sku.id
),
agg as (
  select user_id, sku_id, date_id as dt, count(*) as order_refund_count_1d, sum(refund_num) as order_refund_num_1d,
         cast(sum(refund_amount) as decimal(16,2)) as order_refund_amount_1d
  from req, d where date_id <= d.day group by all
)
select agg.user_id, agg.sku_id, agg.dt, sku.sku_name, sku.category1_id, sku.category1_name, sku.category2_id,
       sku.category2_name, sku.category3_id, sku.category3_name, sku.tm_id, sku.tm_name,
       agg.order_refund_count_1d, agg.order_refund_num_1d, agg.order_refund_amount_1d
from agg left join sku on sku.id = agg.sku_id
