"""Column layouts of the three payment tables, in release order.

A release delivers general payments (75 fields), research payments (176 fields) and ownership
interests (29 fields) as positional CSV records. The layouts are built from the shared blocks
that the three record kinds repeat, so every table agrees on the names of the blocks it shares.
All columns are nullable text except the few typed amount and count columns.
"""

from __future__ import annotations

from pyspark.sql.types import DataType, DecimalType, IntegerType, StringType, StructField, StructType

GENERAL = "general_payments"
RESEARCH = "research_payments"
OWNERSHIP = "ownership_interests"
PAYMENT_TABLES = (GENERAL, RESEARCH, OWNERSHIP)

AMOUNT = "total_amount_of_payment_usdollars"
INVESTED = "total_amount_invested_usdollars"
PHYSICIAN_ID = "physician_profile_id"
DISPUTE_FLAG = "dispute_status_for_publication"

HOSPITAL = ["teaching_hospital_ccn", "teaching_hospital_id", "teaching_hospital_name"]
RECIPIENT = [
    "physician_profile_id",
    "physician_first_name",
    "physician_middle_name",
    "physician_last_name",
    "physician_name_suffix",
    "recipient_primary_business_street_address_line1",
    "recipient_primary_business_street_address_line2",
    "recipient_city",
    "recipient_state",
    "recipient_zip_code",
    "recipient_country",
    "recipient_province",
    "recipient_postal_code",
    "physician_primary_type",
    "physician_specialty",
]
LICENSES = [f"physician_license_state_code{i}" for i in range(1, 6)]
PAYER = [
    "submitting_manufacturer_or_gpo_name",
    "manufacturer_or_gpo_making_payment_id",
    "manufacturer_or_gpo_making_payment_name",
    "manufacturer_or_gpo_making_payment_state",
    "manufacturer_or_gpo_making_payment_country",
]
PRODUCTS = [
    name
    for n in range(1, 6)
    for name in (
        f"covered_or_noncovered_indicator_{n}",
        f"indicate_drug_or_biological_or_device_or_medical_supply_{n}",
        f"product_category_or_therapeutic_area_{n}",
        f"name_of_drug_or_biological_or_device_or_medical_supply_{n}",
        f"associated_drug_or_biological_ndc_{n}",
    )
]
INVESTIGATORS = [
    name
    for n in range(1, 6)
    for name in (
        f"principal_investigator_{n}_profile_id",
        f"principal_investigator_{n}_first_name",
        f"principal_investigator_{n}_middle_name",
        f"principal_investigator_{n}_last_name",
        f"principal_investigator_{n}_name_suffix",
        f"principal_investigator_{n}_business_street_address_line1",
        f"principal_investigator_{n}_business_street_address_line2",
        f"principal_investigator_{n}_city",
        f"principal_investigator_{n}_state",
        f"principal_investigator_{n}_zip_code",
        f"principal_investigator_{n}_country",
        f"principal_investigator_{n}_province",
        f"principal_investigator_{n}_postal_code",
        f"principal_investigator_{n}_primary_type",
        f"principal_investigator_{n}_specialty",
        *[f"principal_investigator_{n}_license_state_code{i}" for i in range(1, 6)],
    )
]

GENERAL_COLUMNS = (
    ["change_type", "covered_recipient_type"]
    + HOSPITAL
    + RECIPIENT
    + LICENSES
    + PAYER
    + [
        AMOUNT,
        "date_of_payment",
        "number_of_payments_included_in_total_amount",
        "form_of_payment_or_transfer_of_value",
        "nature_of_payment_or_transfer_of_value",
        "city_of_travel",
        "state_of_travel",
        "country_of_travel",
        "physician_ownership_indicator",
        "third_party_payment_recipient_indicator",
        "name_of_third_party_entity_receiving_payment",
        "charity_indicator",
        "third_party_equals_covered_recipient_indicator",
        "contextual_information",
        "delay_in_publication_indicator",
        "record_id",
        DISPUTE_FLAG,
        "related_product_indicator",
    ]
    + PRODUCTS
    + ["program_year", "payment_publication_date"]
)

RESEARCH_COLUMNS = (
    ["change_type", "covered_recipient_type", "noncovered_recipient_entity_name"]
    + HOSPITAL
    + RECIPIENT
    + LICENSES
    + INVESTIGATORS
    + PAYER
    + ["related_product_indicator"]
    + PRODUCTS
    + [AMOUNT, "date_of_payment", "form_of_payment_or_transfer_of_value"]
    + [f"expenditure_category{i}" for i in range(1, 7)]
    + [
        "preclinical_research_indicator",
        "delay_in_publication_indicator",
        "name_of_study",
        DISPUTE_FLAG,
        "record_id",
        "program_year",
        "payment_publication_date",
        "clinicaltrials_gov_identifier",
        "research_information_link",
        "context_of_research",
    ]
)

OWNERSHIP_COLUMNS = (
    ["change_type"]
    + RECIPIENT
    + ["record_id", "program_year", INVESTED, "value_of_interest", "terms_of_interest"]
    + PAYER
    + [DISPUTE_FLAG, "interest_held_by_physician_or_an_immediate_family_member", "payment_publication_date"]
)

# Typed columns; every other column is text.
TYPED: dict[str, dict[str, DataType]] = {
    GENERAL: {AMOUNT: DecimalType(10, 2), "number_of_payments_included_in_total_amount": IntegerType()},
    RESEARCH: {AMOUNT: DecimalType(10, 2)},
    OWNERSHIP: {INVESTED: DecimalType(18, 3), "value_of_interest": DecimalType(18, 3)},
}

COLUMNS = {GENERAL: GENERAL_COLUMNS, RESEARCH: RESEARCH_COLUMNS, OWNERSHIP: OWNERSHIP_COLUMNS}

# Release file name patterns, in glob syntax, routed to the table their records load into.
FILE_PATTERNS = {
    GENERAL: "OP_DTL_GNRL_P*.csv",
    RESEARCH: "OP_DTL_RSRCH_P*.csv",
    OWNERSHIP: "*OWNRSHP_*.csv",
}


def schema(table: str) -> StructType:
    """The typed schema of one payment table, in release order."""
    typed = TYPED[table]
    return StructType([StructField(c, typed.get(c, StringType()), True) for c in COLUMNS[table]])


def field_count(table: str) -> int:
    return len(COLUMNS[table])


def field_position(table: str, column: str) -> int:
    """1-based position of a column in its release record."""
    return COLUMNS[table].index(column) + 1
