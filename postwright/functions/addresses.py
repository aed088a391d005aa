"""Email address validation, domain extraction and provider send limits."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from postwright.functions.text import or_default

# Prefix match: there is no end anchor, so an address followed by other text is still valid.
ADDRESS_PATTERN = r"^[a-zA-Z0-9._%+-]+@[a-zA-Z0-9.-]+\.[a-zA-Z]{2,}"

# Daily send limit per account, keyed by provider domain.
PROVIDER_LIMITS = {
    "gmail.com": 500,
    "outlook.com": 300,
    "hotmail.com": 300,
    "yahoo.com": 100,
    "bigmail.example": 500,
    "postbox.example": 300,
}
DEFAULT_PROVIDER_LIMIT = 100

# Percentage of the daily limit that can be used without being flagged by the provider.
SAFE_LIMIT_PERCENT = 80


def is_valid_address(address: Column) -> Column:
    return or_default(address.rlike(ADDRESS_PATTERN), False)


def extract_domain(address_col: str) -> Column:
    """Return the text after the last '@' without normalizing it, or null if there is no '@'."""
    return F.when(
        F.col(address_col).contains("@"), F.substring_index(address_col, "@", -1)
    )


def get_provider_limit(
    address_col: str, limits: Mapping[str, int] = PROVIDER_LIMITS
) -> Column:
    domain = F.lower(extract_domain(address_col))
    limit_cases = [F.when(domain == name, limit) for name, limit in limits.items()]
    return F.coalesce(*limit_cases, F.lit(DEFAULT_PROVIDER_LIMIT))
