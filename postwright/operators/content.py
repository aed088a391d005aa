"""Message rendering. Each template is compiled into a single column expression, so rendering needs no shuffle."""

import json
from collections.abc import Mapping
from dataclasses import asdict, dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postwright.functions.industries import ALL_GROUPS, GENERAL_GROUP, industry_group
from postwright.functions.text import (
    fill_template_single_pass,
    fill_template_sequential,
    or_default,
)
from postwright.sources.templates import Template
from postwright.tables import DEFAULT_POSITION

# Salutation for a plain mail merge, where the recipient's name is unknown.
DEFAULT_SALUTATION = "HR Manager"

# Company placeholders for tailored messages, in substitution order, each mapped to the fallback
# text used when the value is missing.
COMPANY_FALLBACKS = {
    "company_name": "Your Company",
    "hr_name": "HR Team",
    "hr_email": "",
    "industry": "your industry",
    "location": "your location",
    "company_size": "your organization",
}


@dataclass(frozen=True)
class SenderProfile:
    """Sender details. Each field fills the `{sender_<field>}` placeholder."""

    name: str = "Job Seeker"
    role: str = "Software Developer"
    experience: str = "3+ years"
    skills: str = "Python, JavaScript, SQL"
    location: str = "Available to relocate"


@dataclass(frozen=True)
class IndustryWording:
    """Message phrases for one industry group, plus suggested keywords for manual editing."""

    industry_note: str
    role_interest: str
    keywords: list[str] = field(default_factory=list)


DEFAULT_WORDING = {
    group: IndustryWording(
        f"I follow {group} news",
        f"{group} engineering",
        [group, f"{group} engineering"],
    )
    for group in ALL_GROUPS
}


@dataclass(frozen=True)
class Tailoring:
    """The sender profile and wording per industry group. Groups without an entry fall back to 'general'."""

    profile: SenderProfile = SenderProfile()
    wording: Mapping[str, IndustryWording] = field(
        default_factory=lambda: DEFAULT_WORDING
    )

    def __post_init__(self):
        if GENERAL_GROUP not in self.wording:
            raise ValueError(f"The wording needs an entry for {GENERAL_GROUP!r}")

    @classmethod
    def from_json(cls, text: str) -> "Tailoring":
        """Parse JSON like {"profile": {"name": ...}, "wording": {"general": {"industry_note": ..., "role_interest": ...}}}."""
        config = json.loads(text)
        wording = {
            group: IndustryWording(**entry)
            for group, entry in config.get("wording", {}).items()
        }
        return cls(
            SenderProfile(**config.get("profile", {})), wording or DEFAULT_WORDING
        )


def position_or_default() -> Column:
    """Return the `position` column, falling back to the default position when it is null or empty."""
    return or_default(F.nullif("position", F.lit("")), DEFAULT_POSITION)


def render_messages(
    companies: DataFrame,
    template: Template,
    extra_placeholders: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add `subject`, `body` and `is_html`. Unknown placeholders are left unchanged, and values are not escaped.

    `extra_placeholders` maps additional body placeholders to columns.
    """
    company_name = F.col("company_name")
    position = position_or_default()
    values = dict(
        company_name=company_name,
        hr_email=F.col("hr_email"),
        hr_name=F.lit(DEFAULT_SALUTATION),
        position=position,
    )
    return companies.withColumns(
        {
            "subject": fill_template_single_pass(
                template.subject, dict(position=position, company_name=company_name)
            ),
            "body": fill_template_sequential(
                template.body, values | dict(extra_placeholders or {})
            ),
            "is_html": F.lit(template.is_html),
        }
    )


def _phrase_for_industry_group(
    wording: Mapping[str, IndustryWording], field_name: str, data_type: str = "string"
) -> Column:
    literals = {
        group: F.lit(getattr(entry, field_name)).cast(data_type)
        for group, entry in wording.items()
    }
    cases = (
        F.when(F.col("industry_group") == group, literal)
        for group, literal in literals.items()
    )
    return F.coalesce(*cases, literals[GENERAL_GROUP])


def _build_placeholder_values(
    companies: DataFrame, tailoring: Tailoring
) -> dict[str, Column]:
    values = {
        name: (
            or_default(name, fallback) if name in companies.columns else F.lit(fallback)
        )
        for name, fallback in COMPANY_FALLBACKS.items()
    }
    values |= {
        f"sender_{name}": F.lit(text)
        for name, text in asdict(tailoring.profile).items()
    }
    return values | {
        name: _phrase_for_industry_group(tailoring.wording, name)
        for name in ("industry_note", "role_interest")
    }


def personalize_messages(
    companies: DataFrame, template: Template, tailoring: Tailoring
) -> DataFrame:
    """Add `industry_group`, a `body` tailored to that group, and the group's `keywords`."""
    body = fill_template_sequential(
        template.body, _build_placeholder_values(companies, tailoring)
    )
    keywords = _phrase_for_industry_group(
        tailoring.wording, "keywords", "array<string>"
    )
    return companies.withColumn("industry_group", industry_group()).withColumns(
        {"body": body, "keywords": keywords}
    )


def render_tailored_messages(
    batch: DataFrame, companies: DataFrame, template: Template, tailoring: Tailoring
) -> DataFrame:
    """Add `subject`, `body` and `is_html` to a queue batch, filling all known placeholders in the subject and body."""
    enriched = batch.join(
        companies.select("id", "industry", "location", "company_size"), "id"
    )
    values = _build_placeholder_values(enriched, tailoring) | {
        "position": position_or_default()
    }
    rendered_columns = {
        part: fill_template_sequential(getattr(template, part), values)
        for part in ("subject", "body")
    }
    classified = enriched.withColumn("industry_group", industry_group())
    return classified.withColumns(
        rendered_columns | {"is_html": F.lit(template.is_html)}
    )
