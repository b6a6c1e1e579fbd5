"""Text expressions: masking, rule rendering and path labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def mask(text: Column) -> Column:
    """Lower-case hex MD5 of the UTF-8 text; NULL stays NULL."""
    return F.md5(text.cast("binary"))


def _money_text(value: Column) -> Column:
    return value.cast("decimal(16,2)").cast("string")


# Templates of the benefit text by rule kind.
SPEND_SAVE = "spend_save"
BUY_PAY = "buy_pay"
PAY = "pay"
SAVE = "save"

# Promotion rule codes and the template each renders with.
ACTIVITY_RULE_TEMPLATES = {"3101": SPEND_SAVE, "3102": BUY_PAY, "3103": PAY}
# Coupon codes and the template each renders with.
COUPON_RULE_TEMPLATES = {"3201": SPEND_SAVE, "3202": BUY_PAY, "3203": SAVE}


def benefit_rule(kind: Column, condition_amount: Column, condition_num: Column,
                 benefit_amount: Column, benefit_discount: Column,
                 templates: dict[str, str]) -> Column:
    """Readable benefit of a promotion rule or coupon.

    ``templates`` maps a rule code to its template; other codes, and any NULL
    operand, give NULL.  ``z`` is the share paid off in tenths,
    ``10 * (1 - discount)``, printed with two decimals like the amounts:

    - spend_save: ``spend {condition_amount} save {benefit_amount}``
    - buy_pay: ``buy {condition_num} pay {z} tenths``
    - pay: ``pay {z} tenths``
    - save: ``save {benefit_amount}``
    """
    z = _money_text(F.lit(10) * (F.lit(1) - benefit_discount))
    texts = {
        SPEND_SAVE: F.concat(F.lit("spend "), _money_text(condition_amount), F.lit(" save "),
                             _money_text(benefit_amount)),
        BUY_PAY: F.concat(F.lit("buy "), condition_num.cast("string"), F.lit(" pay "), z,
                          F.lit(" tenths")),
        PAY: F.concat(F.lit("pay "), z, F.lit(" tenths")),
        SAVE: F.concat(F.lit("save "), _money_text(benefit_amount)),
    }
    rendered = None
    for code, template in templates.items():
        rendered = (F.when(kind == code, texts[template]) if rendered is None
                    else rendered.when(kind == code, texts[template]))
    return rendered


def step_label(step: Column, page_id: Column) -> Column:
    """``step-<n>:<page_id>`` label of a position in a page path."""
    return F.concat(F.lit("step-"), step.cast("string"), F.lit(":"), page_id)
