-- Subsidy rate of promotions starting in the last 30 days (DuckDB).
with d as (select max(dt) as day from catalog_lines),
rules as (
    with d as (select max(dt) as day from catalog_lines),
    snap as (select tbl, string_split(line, chr(9)) as f from catalog_lines, d where dt = d.day),
    r as (select nullif(f[1], '') as id, arg_min(f, (-len(list_filter(f[1:8], lambda x: x <> '')), f)) as f from snap where tbl = 'activity_rule' and nullif(f[1], '') is not null group by 1),
    a as (select nullif(f[1], '') as id, arg_min(f, (-len(list_filter([f[2], f[4], f[5], f[6], f[7]], lambda x: x <> '')), f[2], f[4], f[5], f[6], f[7])) as f from snap where tbl = 'activity_info' group by 1),
    dic as (select nullif(f[4], '') as parent, nullif(f[2], '') as code, min(nullif(f[3], '')) as name from snap where tbl = 'base_dic' group by 1, 2),
    t as (
      select r.id, r.f, try_cast(nullif(r.f[4], '') as decimal(16,2)) as ca, try_cast(nullif(r.f[5], '') as bigint) as cn,
             try_cast(nullif(r.f[6], '') as decimal(16,2)) as ba, try_cast(nullif(r.f[7], '') as decimal(16,2)) as bd
      from r
    )
    select t.id as activity_rule_id, nullif(t.f[2], '') as activity_id, nullif(a.f[2], '') as activity_name,
           nullif(t.f[3], '') as activity_type_code, dic.name as activity_type_name, nullif(a.f[4], '') as activity_desc,
           nullif(a.f[5], '') as start_time, nullif(a.f[6], '') as end_time, nullif(a.f[7], '') as create_time,
           ca as condition_amount, cn as condition_num, ba as benefit_amount, bd as benefit_discount,
           case nullif(t.f[3], '')
             when '3101' then 'spend ' || cast(ca as varchar) || ' save ' || cast(ba as varchar)
             when '3102' then 'buy ' || cast(cn as varchar) || ' pay ' || cast(cast(10 * (1 - bd) as decimal(16,2)) as varchar) || ' tenths'
             when '3103' then 'pay ' || cast(cast(10 * (1 - bd) as decimal(16,2)) as varchar) || ' tenths'
           end as benefit_rule,
           nullif(t.f[8], '') as benefit_level
    from t
    left join a on a.id = nullif(t.f[2], '')
    left join dic on dic.parent = '31' and dic.code = nullif(t.f[3], '')
),
act as (
  select activity_id, min((activity_name, start_time)) as v from rules group by 1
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
  select activity_id, sum(split_original_amount) as orig, sum(split_activity_amount) as red
  from lines, d
  where activity_id is not null and date_id <= d.day and date_id >= strftime(cast(d.day as date) - interval 29 day, '%Y-%m-%d')
  group by 1
)
select (select day from d) as dt, act.activity_id, act.v[1] as activity_name,
       strftime(try_cast(act.v[2] as timestamp), '%Y-%m-%d') as start_date,
       case when used.orig is null or used.red is null or used.orig = 0 then null
            else cast(round(cast(used.red as decimal(38,10)) / used.orig, 2) as decimal(16,2)) end as reduce_rate
from act left join used on used.activity_id = act.activity_id, d
where strftime(try_cast(act.v[2] as timestamp), '%Y-%m-%d') >= strftime(cast(d.day as date) - interval 29 day, '%Y-%m-%d')
