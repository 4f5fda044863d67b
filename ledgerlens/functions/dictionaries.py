"""Reference values used by header mapping and the quality rules.

These lists define what a valid transaction looks like; they are data, kept
in one place so that rules, tests and documentation agree on them.
"""

from __future__ import annotations

# The 26 columns of a transaction export, in file order. All are required.
FEED_COLUMNS = [
    "transaction_id",
    "customer_id",
    "customer_name",
    "email",
    "phone",
    "country",
    "city",
    "postal_code",
    "department",
    "category",
    "product_name",
    "product_code",
    "quantity",
    "unit_price",
    "discount_percent",
    "tax_rate",
    "payment_method",
    "status",
    "tier",
    "order_date",
    "is_returning_customer",
    "loyalty_points",
    "rating",
    "region_code",
    "sales_rep_id",
    "total_amount",
]

# Header aliases: canonical name -> accepted normalised headers, in the
# order they are tried (31 canonical names; the five derived columns
# product_id, price, user_id, amount and event_ts only have aliases here).
HEADER_ALIASES = {
    "transaction_id": ["transaction_id", "order_id", "invoice_id", "order_number"],
    "customer_id": ["customer_id", "customerid", "client_id", "buyer_id"],
    "customer_name": ["customer_name", "client_name", "buyer_name", "customer"],
    "email": ["email", "email_address", "customer_email"],
    "phone": ["phone", "phone_number", "mobile", "mobile_number"],
    "country": ["country", "country_name"],
    "city": ["city", "town"],
    "postal_code": ["postal_code", "zip", "zip_code", "postcode"],
    "department": ["department", "dept"],
    "category": ["category", "product_category"],
    "product_name": ["product_name", "item_name", "product", "item"],
    "product_code": ["product_code", "sku", "item_code", "sku_code"],
    "product_id": ["product_id", "item_id"],
    "quantity": ["quantity", "qty", "item_qty"],
    "unit_price": ["unit_price", "unitprice", "unit_cost"],
    "price": ["price"],
    "discount_percent": ["discount_percent", "discount_pct", "discount_rate", "discount"],
    "tax_rate": ["tax_rate", "vat_rate", "vat", "tax"],
    "payment_method": ["payment_method", "payment", "payment_type", "payment_mode"],
    "status": ["status", "order_status"],
    "tier": ["tier", "customer_tier", "loyalty_tier"],
    "order_date": ["order_date", "date", "order_timestamp", "order_time"],
    "is_returning_customer": ["is_returning_customer", "returning_customer", "is_repeat", "repeat_customer"],
    "loyalty_points": ["loyalty_points", "points", "reward_points"],
    "rating": ["rating", "review_rating", "score"],
    "region_code": ["region_code", "region", "state_code", "state"],
    "sales_rep_id": ["sales_rep_id", "sales_rep", "rep_id", "salesperson_id"],
    "total_amount": ["total_amount", "order_total", "total", "revenue"],
    "user_id": ["user_id"],
    "amount": ["amount"],
    "event_ts": ["event_ts", "event_time", "event_timestamp"],
}

# Fields that must be non-blank on every row (rule MISSING_REQUIRED).
REQUIRED_FIELDS = ["transaction_id", "order_date", "total_amount", "quantity", "unit_price"]

# Reference names for the near-miss (typo) test; compared lower-cased, no aliases.
COUNTRY_REFERENCE = [
    "usa", "united states", "canada", "united kingdom", "uk", "germany", "france", "spain",
    "italy", "turkey", "australia", "brazil", "india", "china", "japan", "mexico", "netherlands",
]
CITY_REFERENCE = [
    "new york", "los angeles", "chicago", "london", "berlin", "paris", "madrid", "rome",
    "istanbul", "ankara", "sydney", "melbourne", "toronto",
]

# Country spellings folded onto one canonical key.
COUNTRY_ALIASES = {
    "usa": "united states",
    "u.s.a": "united states",
    "uk": "united kingdom",
    "u.k": "united kingdom",
    "turkiye": "turkey",
}

# Countries the location rules know about.
KNOWN_COUNTRIES = [
    "united states", "united kingdom", "canada", "germany", "france", "spain", "italy",
    "netherlands", "turkey", "australia", "brazil", "india", "china", "japan", "mexico",
]

# Cities whose country is fixed; these win over a map learned from the data.
CITY_TO_COUNTRY = {
    "new york": "united states",
    "los angeles": "united states",
    "chicago": "united states",
    "london": "united kingdom",
    "amsterdam": "netherlands",
    "berlin": "germany",
    "paris": "france",
    "madrid": "spain",
    "rome": "italy",
    "istanbul": "turkey",
    "ankara": "turkey",
    "sydney": "australia",
    "melbourne": "australia",
    "toronto": "canada",
}

# Sales region expected for each known country.
COUNTRY_TO_REGION = {
    "united states": "NA",
    "canada": "NA",
    "mexico": "LATAM",
    "united kingdom": "EU",
    "germany": "EU",
    "france": "EU",
    "spain": "EU",
    "italy": "EU",
    "netherlands": "EU",
    "turkey": "MEA",
    "australia": "APAC",
    "india": "APAC",
    "china": "APAC",
    "japan": "APAC",
    "brazil": "LATAM",
}

# Postal code formats (applied to the upper-cased, alphanumeric-only code).
POSTAL_CODE_PATTERNS = {
    "united states": r"^\d{5}(\d{4})?$",
    "canada": r"^[A-Z]\d[A-Z]\d[A-Z]\d$",
    "united kingdom": r"^[A-Z]{1,2}\d[A-Z\d]?\d[A-Z]{2}$",
    "germany": r"^\d{5}$",
    "france": r"^\d{5}$",
    "spain": r"^\d{5}$",
    "italy": r"^\d{5}$",
    "netherlands": r"^\d{4}[A-Z]{2}$",
    "turkey": r"^\d{5}$",
    "australia": r"^\d{4}$",
    "india": r"^\d{6}$",
    "china": r"^\d{6}$",
    "japan": r"^\d{7}$",
    "mexico": r"^\d{5}$",
    "brazil": r"^\d{8}$",
}

# International dialling prefixes and the countries that use them.
PHONE_PREFIX_COUNTRIES = {
    "1": ["united states", "canada"],
    "44": ["united kingdom"],
    "49": ["germany"],
    "33": ["france"],
    "34": ["spain"],
    "39": ["italy"],
    "31": ["netherlands"],
    "90": ["turkey"],
    "61": ["australia"],
    "91": ["india"],
    "86": ["china"],
    "81": ["japan"],
    "52": ["mexico"],
    "55": ["brazil"],
}

# Allowed values of the categorical fields (compared lower-cased and trimmed).
ALLOWED_STATUSES = ["approved", "completed", "pending", "processing", "rejected"]
ALLOWED_PAYMENT_METHODS = ["cash", "check", "credit card", "crypto", "paypal", "wire transfer"]
STATUS_REQUIRES_PAYMENT = ["approved", "completed"]
ALLOWED_DEPARTMENTS = ["finance", "marketing", "sales", "support", "operations", "legal", "it", "hr"]
ALLOWED_CATEGORIES = ["electronics", "furniture", "clothing", "hardware", "software"]

# Boolean text tokens (compared lower-cased and trimmed).
TRUE_TOKENS = ["true", "1", "yes"]
FALSE_TOKENS = ["false", "0", "no"]

# Quality rules in evaluation order with their severities.
RULES = [
    ("MISSING_REQUIRED", "error"),
    ("PRICE_MISMATCH", "error"),
    ("DUPLICATE_TRANSACTION_ID", "error"),
    ("SUSPECTED_TYPO", "info"),
    ("COUNTRY_CITY_MISMATCH", "error"),
    ("REGION_COUNTRY_MISMATCH", "error"),
    ("POSTAL_CODE_INVALID", "warn"),
    ("PHONE_COUNTRY_MISMATCH", "warn"),
    ("FINANCIAL_TOTAL_MISMATCH", "error"),
    ("STATUS_INVALID", "warn"),
    ("PAYMENT_METHOD_INVALID", "warn"),
    ("STATUS_PAYMENT_INCONSISTENT", "warn"),
    ("CATEGORY_INVALID", "warn"),
    ("DEPARTMENT_INVALID", "warn"),
]

# Source columns each rule points at (MISSING_REQUIRED points at none).
RULE_COLUMNS = {
    "DUPLICATE_TRANSACTION_ID": ["transaction_id"],
    "COUNTRY_CITY_MISMATCH": ["country", "city"],
    "SUSPECTED_TYPO": ["country", "city"],
    "REGION_COUNTRY_MISMATCH": ["region_code"],
    "POSTAL_CODE_INVALID": ["postal_code"],
    "PHONE_COUNTRY_MISMATCH": ["phone"],
    "FINANCIAL_TOTAL_MISMATCH": ["total_amount"],
    "PRICE_MISMATCH": ["total_amount"],
    "STATUS_INVALID": ["status"],
    "PAYMENT_METHOD_INVALID": ["payment_method"],
    "STATUS_PAYMENT_INCONSISTENT": ["status", "payment_method"],
    "CATEGORY_INVALID": ["category"],
    "DEPARTMENT_INVALID": ["department"],
}

SEVERITY_ORDER = ["error", "warn", "info"]

# Thresholds of the dataset-level checks.
LEARNED_CITY_MIN_ROWS = 25
LEARNED_CITY_MIN_SHARE = 0.9
TEMPORAL_UNIFORMITY_THRESHOLD = 0.9
NULL_HEAVY_THRESHOLD = 0.95
CUSTOMER_NAME_MIN_RATIO = 0.05
DRY_RUN_ROWS = 50_000
PROFILE_MISSING_SENTINELS = ["", "null", "none", "na", "n/a"]
