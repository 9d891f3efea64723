"""Declared columns and types of the source tables and of the job outputs."""

from __future__ import annotations

import re

from pyspark.sql import types as T


_ATOMIC = {
    "int": T.IntegerType(), "bigint": T.LongType(), "string": T.StringType(),
    "date": T.DateType(), "double": T.DoubleType(), "boolean": T.BooleanType(),
    "timestamp_ntz": T.TimestampNTZType(), "timestamp": T.TimestampType(),
}
_DECIMAL = re.compile(r"decimal\((\d+),(\d+)\)")


def _type(name: str) -> T.DataType:
    decimal = _DECIMAL.fullmatch(name)
    if decimal:
        return T.DecimalType(int(decimal.group(1)), int(decimal.group(2)))
    return _ATOMIC[name]


def _schema(spec: str) -> T.StructType:
    """A flat schema from ``"name type, name type, ..."`` without a running session."""
    fields = []
    for part in re.split(r",\s*(?![^()]*\))", spec):
        name, type_text = part.strip().split(None, 1)
        fields.append(T.StructField(name, _type(type_text.replace(" ", "")), True))
    return T.StructType(fields)


MONEY = T.DecimalType(18, 2)

# Source tables, one Parquet dataset each.
SOURCES: dict[str, T.StructType] = {
    "card_products": _schema("product_id int, product_name string, min_billing decimal(18,2)"),
    "accounts": _schema(
        "account_id bigint, tax_id string, account_status string, card_status string, "
        "block_reason string, product_id int, product_name string, days_overdue int, "
        "account_limit decimal(18,2), open_invoice_amount decimal(18,2), income decimal(18,2), "
        "origin_store_tax_id string, origin_store string"
    ),
    "customer_profiles": _schema(
        "account_id bigint, name string, email string, state string, district string, "
        "street string, postal_code string, street_number string, address_extra string, "
        "tax_id string, birth_text string, sex string, city string, person_type string, "
        "identity_number string, review_status string, education string, "
        "marital_status string, signup_text string"
    ),
    "registrations": _schema("account_id bigint, registered_text string"),
    "phones": _schema("account_id bigint, mobile_phone string, home_phone string"),
    "invoices": _schema(
        "invoice_id bigint, account_id bigint, due_date date, active_code string, "
        "sms_code string, invoice_amount decimal(18,2)"
    ),
    "invoice_payments": _schema(
        "invoice_id bigint, account_id bigint, paid_on date, paid_amount decimal(18,2)"
    ),
    "card_purchases": _schema(
        "purchase_id bigint, account_id bigint, store_code int, sold_at timestamp_ntz, "
        "loaded_at timestamp_ntz, amount decimal(18,2), instalments int, status string"
    ),
    "credit_limits": _schema(
        "account_id bigint, total_limit decimal(18,2), used_limit decimal(18,2), "
        "available_limit decimal(18,2), updated_at timestamp_ntz"
    ),
    "instalment_plans": _schema(
        "plan_id bigint, account_id bigint, invoice_id bigint, status string, created_on date, "
        "instalment_count int, plan_amount decimal(18,2)"
    ),
    "insurance_policies": _schema(
        "policy_id bigint, product_code string, status string, enrolled_at timestamp_ntz"
    ),
    "policy_answers": _schema(
        "answer_id bigint, policy_id bigint, field_code string, answer string"
    ),
}

# Tables some deployments add: store master, city postal ranges, allocated queue
# keys and card dependants. Their extracts run only where the tables exist.
OPTIONAL_SOURCES: dict[str, T.StructType] = {
    "stores": _schema("store_code bigint, store_tax_id string, import_code string"),
    "postal_cities": _schema(
        "city_id bigint, range_start int, range_end int, city string, municipality_code int"),
    "key_pool": _schema("queue_id bigint"),
    "dependants": _schema(
        "dependant_id bigint, account_id bigint, name string, registered_on date, "
        "birth_date date, status string, sex string, tax_id string"),
}

ACCOUNT_MART = _schema(
    "person_id string, card_status string, block_reason string, used_limit double, "
    "total_limit double, has_insurance int, has_dental int, has_instalment_plan int, "
    "has_invoice_protection int, last_purchase_at timestamp_ntz, first_purchase_at timestamp_ntz, "
    "signup_date date, days_overdue int, origin_store string, invoice_amount double, "
    "paid_amount double, account_status string, product_id int, product_name string, "
    "account_id bigint, due_date date, has_sms int, is_invoice_active int, last_paid_on date, "
    "available_limit double"
)

CUSTOMER_FEED = _schema(
    "queue_id bigint, source_system string, legal_name string, trade_name string, email string, "
    "keyword string, country string, state string, district string, street string, "
    "postal_code string, street_number string, tax_id string, tax_check bigint, birth_date date, "
    "origin string, created_by string, sex string, city string, person_type string, "
    "identity_number string, integration_type string, integration_status string, "
    "registered_on date, selected_on date, tax_base bigint, phone1_area string, "
    "phone1_number string, phone2_area string, phone2_number string"
)


def type_name(data_type: T.DataType) -> str:
    """Spark's SQL name of a type, e.g. ``decimal(18,2)`` or ``timestamp_ntz``."""
    return data_type.simpleString()
