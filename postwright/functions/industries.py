"""Classification of free-text industry names into a fixed set of groups."""

from pyspark.sql import Column

from postwright.functions.text import find_first_phrase, or_default

# Listed in order of precedence: 'Energy Technology' is classified as technology.
INDUSTRY_GROUPS = (
    "technology",
    "finance",
    "healthcare",
    "education",
    "retail",
    "manufacturing",
    "consulting",
    "media",
    "automotive",
    "energy",
)
GENERAL_GROUP = "general"
ALL_GROUPS = (*INDUSTRY_GROUPS, GENERAL_GROUP)


def industry_group(industry: Column | str = "industry") -> Column:
    """Return the first group whose name appears in the industry, or 'general' if none does."""
    return or_default(find_first_phrase(industry, INDUSTRY_GROUPS), GENERAL_GROUP)
