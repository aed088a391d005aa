"""Read and look up email templates."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postwright.sources.folders import Folder

# Template files contain only a body, so they use these defaults for the subject and attachments.
DEFAULT_SUBJECT = "Application for {position} at {company_name}"
DEFAULT_ATTACHMENTS = ("resume.pdf",)


class UnknownTemplateError(LookupError):
    """No template has the requested name."""


@dataclass(frozen=True)
class Template:
    """An email subject and body with `{placeholder}` fields."""

    subject: str
    body: str
    is_html: bool = True


def read_templates(
    spark: SparkSession, folder: Folder, subject: str = DEFAULT_SUBJECT
) -> DataFrame:
    """Read one template per .html file, with its `path`, its `placeholders`, and a `reason` if it is invalid."""
    text = F.try_validate_utf8(F.coalesce(F.col("content").cast("string"), F.lit("")))
    html_files = folder.files(spark, everything=True).filter(
        F.col("path").endswith(".html")
    )
    return html_files.withColumn("body", F.regexp_replace(text, "\r\n?", "\n")).select(
        "path",
        F.regexp_extract("path", r"([^/]*)\.html\z", 1).alias("name"),
        F.lit(subject).alias("subject"),
        "body",
        F.lit(True).alias("is_html"),
        F.lit(list(DEFAULT_ATTACHMENTS)).alias("attachments"),
        F.sort_array(
            F.array_distinct(F.regexp_extract_all("body", F.lit(r"\{(\w+)\}")))
        ).alias("placeholders"),
        F.when(F.col("body").isNull(), "not UTF-8").alias("reason"),
    )


def find_template(templates: DataFrame, name: str) -> Template:
    """Collect the template with this exact name to the driver, so it can be compiled into a column expression."""
    row = (
        templates.filter(F.col("name") == name)
        .select("subject", "body", "is_html")
        .first()
    )
    if row is None:
        raise UnknownTemplateError(f"No template is named {name!r}")
    return Template(row.subject, row.body, row.is_html is not False)
