"""Which sign-ups come from the same person."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forkline.operators.components import connected_components

#: An email or phone on more sign-ups than this is a filler and links nobody.
MOST_SIGNUPS = 5


def plain_email(email: Column) -> Column:
    """An email without surrounding white space, case and +tag; null if it has no @."""
    trimmed = F.lower(F.regexp_replace(email, r"^\s+|\s+$", ""))
    return F.when(F.contains(email, F.lit("@")), F.regexp_replace(trimmed, r"\+[^@]*@", "@"))


def plain_phone(phone: Column) -> Column:
    """The last ten digits before any extension (x); null if there are fewer."""
    digits = F.regexp_replace(F.regexp_replace(phone, r"(?s)[xX].*", ""), "[^0-9]", "")
    return F.when(F.length(digits) >= 10, F.right(digits, F.lit(10)))


def customer_identities(signups: DataFrame, most_signups: int = MOST_SIGNUPS) -> DataFrame:
    """The person behind every sign-up, and how many sign-ups the person has.

    Sign-ups sharing an email or a phone, in whatever spelling, belong to one
    person, also through others.  A value on more than ``most_signups`` sign-ups links
    nobody.  ``person_id`` is the person's smallest signup_id.
    """
    rows = signups.select("signup_id", "email", "phone").distinct()
    values = rows.select("signup_id", F.explode(F.array(
        F.struct(F.lit("email").alias("kind"), plain_email(F.col("email")).alias("value")),
        F.struct(F.lit("phone").alias("kind"), plain_phone(F.col("phone")).alias("value")),
    )).alias("shared")).select("signup_id", "shared.*").where("value is not null")
    # Counts and smallest ids are combined before the shuffle, so a filler on very many sign-ups is no burden.
    linking = values.groupBy("kind", "value").agg(F.count("*").alias("signups"), F.min("signup_id").alias("first")).where(
        F.col("signups").between(2, most_signups)
    )
    links = values.join(linking, ["kind", "value"]).select(F.col("signup_id").alias("a"), F.col("first").alias("b"))
    groups = connected_components(links)
    people = rows.select("signup_id").join(groups, F.col("signup_id") == F.col("node"), "left").select(
        "signup_id", F.coalesce("root", "signup_id").alias("person_id")
    )
    sizes = people.groupBy("person_id").agg(F.count("*").alias("person_signups"))
    return people.join(sizes, "person_id").select("signup_id", "person_id", "person_signups")


CUSTOMER_IDENTITIES_SQL = r"""
WITH RECURSIVE s AS (SELECT DISTINCT * FROM signups),
v AS (SELECT signup_id, 'e' || regexp_replace(lower(regexp_replace(email, '^\s+|\s+$', '', 'g')), '\+[^@]*@', '@') AS value
    FROM s WHERE email LIKE '%@%'
  UNION ALL SELECT signup_id, 'p' || right(digits, 10) FROM (SELECT signup_id,
    regexp_replace(regexp_replace(phone, '(?s)[xX].*', ''), '[^0-9]', '', 'g') AS digits FROM s) WHERE length(digits) >= 10),
k AS (SELECT value FROM v GROUP BY value HAVING COUNT(*) BETWEEN 2 AND 5),
l AS (SELECT DISTINCT x.signup_id AS a, y.signup_id AS b FROM v x JOIN v y USING (value) JOIN k USING (value)),
r AS (SELECT signup_id AS a, signup_id AS b FROM s UNION SELECT r.a, l.b FROM r JOIN l ON r.b = l.a)
SELECT a AS signup_id, MIN(b) AS person_id, COUNT(*) AS person_signups FROM r GROUP BY a
"""
