-- Per coupon starting in the last 30 days: 30-day original amount and coupon discount (DuckDB).
with d as (select max(dt) as day from catalog_lines),
cp as (
    with d as (select max(dt) as day from catalog_lines),
    snap as (select tbl, string_split(line, chr(9)) as f from catalog_lines, d where dt = d.day),
    c as (select nullif(f[1], '') as id, arg_min(f, (-len(list_filter(f[1:16], lambda x: x <> '')), f)) as f from snap where tbl = 'coupon_info' and nullif(f[1], '') is not null group by 1),
    dic as (select nullif(f[4], '') as parent, nullif(f[2], '') as code, min(nullif(f[3], '')) as name from snap where tbl = 'base_dic' group by 1, 2),
    t as (
      select c.id, f, try_cast(nullif(f[4], '') as decimal(16,2)) as ca, try_cast(nullif(f[5], '') as bigint) as cn,
             try_cast(nullif(f[7], '') as decimal(16,2)) as ba, try_cast(nullif(f[8], '') as decimal(16,2)) as bd
      from c
    )
    select t.id, nullif(f[2], '') as coupon_name, nullif(f[3], '') as coupon_type_code, ty.name as coupon_type_name,
           ca as condition_amount, cn as condition_num, nullif(f[6], '') as activity_id, ba as benefit_amount,
           bd as benefit_discount,
           case nullif(f[3], '')
             when '3201' then 'spend ' || cast(ca as varchar) || ' save ' || cast(ba as varchar)
             when '3202' then 'buy ' || cast(cn as varchar) || ' pay ' || cast(cast(10 * (1 - bd) as decimal(16,2)) as varchar) || ' tenths'
             when '3203' then 'save ' || cast(ba as varchar)
           end as benefit_rule,
           nullif(f[9], '') as create_time, nullif(f[10], '') as range_type_code, sc.name as range_type_name,
           try_cast(nullif(f[11], '') as bigint) as limit_num, try_cast(nullif(f[12], '') as bigint) as taken_count,
           nullif(f[13], '') as start_time, nullif(f[14], '') as end_time, nullif(f[15], '') as operate_time,
           nullif(f[16], '') as expire_time
    from t
    left join dic ty on ty.parent = '32' and ty.code = nullif(f[3], '')
    left join dic sc on sc.parent = '33' and sc.code = nullif(f[10], '')
),
lines as (
    with d as (select max(dt) as day from catalog_lines),
    env as (
      select distinct tbl, type, ts, data from db_changes
      where tbl in ('order_detail', 'order_info', 'order_detail_activity', 'order_detail_coupon')
        and type in ('bootstrap-insert', 'insert')
    ),
    j as (
      select tbl, ts, data, json_extract_string(data, '$.id') as id,
             row_number() over (partition by tbl, json_extract_string(data, '$.id') order by ts, data) as rn
      from env
    ),
    lines as (select ts, data from j where tbl = 'order_detail' and rn = 1),
    heads as (
      select json_extract_string(data, '$.id') as order_id, json_extract_string(data, '$.user_id') as user_id,
             json_extract_string(data, '$.province_id') as province_id
      from j where tbl = 'order_info' and rn = 1
    ),
    acts as (
      select json_extract_string(data, '$.order_detail_id') as line_id,
             arg_min(json_extract_string(data, '$.activity_id'), id) as activity_id,
             arg_min(json_extract_string(data, '$.activity_rule_id'), id) as activity_rule_id
      from j where tbl = 'order_detail_activity' group by 1
    ),
    cps as (
      select json_extract_string(data, '$.order_detail_id') as line_id,
             arg_min(json_extract_string(data, '$.coupon_id'), id) as coupon_id
      from j where tbl = 'order_detail_coupon' group by 1
    ),
    dic as (
      select nullif(string_split(line, chr(9))[2], '') as code, min(nullif(string_split(line, chr(9))[3], '')) as name
      from catalog_lines, d
      where tbl = 'base_dic' and dt = d.day and nullif(string_split(line, chr(9))[4], '') = '24'
      group by 1
    )
    select json_extract_string(l.data, '$.id') as id,
           json_extract_string(l.data, '$.order_id') as order_id,
           h.user_id, json_extract_string(l.data, '$.sku_id') as sku_id, h.province_id,
           a.activity_id, a.activity_rule_id, c.coupon_id,
           strftime(try_cast(json_extract_string(l.data, '$.create_time') as timestamp), '%Y-%m-%d') as date_id,
           json_extract_string(l.data, '$.create_time') as create_time,
           json_extract_string(l.data, '$.source_id') as source_id,
           json_extract_string(l.data, '$.source_type') as source_type_code,
           dic.name as source_type_name,
           try_cast(json_extract_string(l.data, '$.sku_num') as bigint) as sku_num,
           cast(try_cast(json_extract_string(l.data, '$.sku_num') as decimal(20,0))
                * try_cast(json_extract_string(l.data, '$.order_price') as decimal(16,2)) as decimal(16,2)) as split_original_amount,
           try_cast(json_extract_string(l.data, '$.split_activity_amount') as decimal(16,2)) as split_activity_amount,
           try_cast(json_extract_string(l.data, '$.split_coupon_amount') as decimal(16,2)) as split_coupon_amount,
           try_cast(json_extract_string(l.data, '$.split_total_amount') as decimal(16,2)) as split_total_amount
    from lines l
    left join heads h on h.order_id = json_extract_string(l.data, '$.order_id')
    left join acts a on a.line_id = json_extract_string(l.data, '$.id')
    left join cps c on c.line_id = json_extract_string(l.data, '$.id')
    left join dic on dic.code = json_extract_string(l.data, '$.source_type')
),
used as (
  select coupon_id, cast(sum(split_original_amount) as decimal(16,2)) as orig, cast(sum(split_coupon_amount) as decimal(16,2)) as red
  from lines, d where coupon_id is not null and date_id <= d.day and date_id >= strftime(cast(d.day as date) - interval 29 day, '%Y-%m-%d') group by 1
)
select cp.id as coupon_id, cp.coupon_name, cp.coupon_type_code, cp.coupon_type_name, cp.benefit_rule,
       strftime(try_cast(cp.start_time as timestamp), '%Y-%m-%d') as start_date, used.orig as original_amount_30d,
       used.red as coupon_reduce_amount_30d, (select day from d) as dt
from cp left join used on used.coupon_id = cp.id, d
where strftime(try_cast(cp.start_time as timestamp), '%Y-%m-%d') >= strftime(cast(d.day as date) - interval 29 day, '%Y-%m-%d')
