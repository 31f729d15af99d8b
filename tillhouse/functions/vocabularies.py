"""Canonical values and accepted spellings for categorical columns that the source stores as free text."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillhouse.frames import collection_literal
from tillhouse.functions.text import fold_accents, title_case


@dataclass(frozen=True, eq=False)
class Vocabulary:
    """Maps free text to canonical terms, ignoring case and surrounding spaces.

    ``terms`` maps each canonical term to its accepted spellings. Unmatched values become null, because a
    guessed category is worse than a missing one. Open-ended vocabularies (``keep_unknown``) keep them
    in title case instead.
    """

    terms: Mapping[str, Sequence[str]]
    underscores_as_spaces: bool = False
    ignore_accents: bool = False
    keep_unknown: bool = False

    def __call__(self, text: Column) -> Column:
        if self.ignore_accents:
            text = fold_accents(text)
        term_lookup = {
            spelling.upper(): term
            for term, spellings in self.terms.items()
            for spelling in spellings
        }
        term = F.try_element_at(
            collection_literal(term_lookup, "map<string,string>"), self._spelling(text)
        )
        return F.coalesce(term, title_case(text)) if self.keep_unknown else term

    def recognises(self, text: Column) -> Column:
        """Check whether ``text`` normalizes to a canonical term."""
        return F.coalesce(self(text).isin(list(self.terms)), F.lit(False))

    def _spelling(self, text: Column) -> Column:
        if self.underscores_as_spaces:
            text = F.replace(text, F.lit("_"), F.lit(" "))
        return F.upper(F.trim(text))


# Canonical business terms and the spellings used by the source systems.
COUNTRY = Vocabulary(
    {
        "Peru": ["pe", "peru"],
        "Colombia": ["co", "colombia"],
        "Mexico": ["mx", "mexico"],
        "Chile": ["cl", "chile"],
        "Argentina": ["ar", "argentina"],
    },
    keep_unknown=True,
)
SEGMENT = Vocabulary({"Regular": ["regular"], "VIP": ["vip"], "Premium": ["premium"]})
CATEGORY = Vocabulary(
    {
        "Deportes": ["deportes", "deporte"],
        "Juguetes": ["juguetes", "juguete"],
        "Electrónica": ["electronica"],
        "Hogar": ["hogar"],
        "Moda": ["moda"],
        "Belleza": ["belleza"],
        "Libros": ["libros"],
    },
    keep_unknown=True,
)
PRODUCT_STATUS = Vocabulary(
    {"Active": ["active"], "Discontinued": ["discontinued", "disc"]}
)
CHANNEL = Vocabulary(
    {"Web": ["web"], "App": ["app"], "Tienda": ["tienda", "tienda fisica"]},
    underscores_as_spaces=True,
)
ORDER_STATUS = Vocabulary(
    {
        "Pending": ["pending"],
        "Completed": ["completed"],
        "Cancelled": ["cancelled"],
        "Shipped": ["shipped"],
    }
)
PAYMENT_METHOD = Vocabulary(
    {
        "Credit Card": ["credit card"],
        "Debit Card": ["debit card"],
        "PayPal": ["paypal"],
        "Cash": ["cash", "efectivo"],
    },
    underscores_as_spaces=True,
)
PAYMENT_STATUS = Vocabulary(
    {
        "Approved": ["approved"],
        "Pending": ["pending"],
        "Failed": ["failed"],
        "Refunded": ["refunded"],
    }
)
TICKET_STATUS = Vocabulary(
    {"Open": ["open"], "In Progress": ["in progress"], "Closed": ["closed"]},
    underscores_as_spaces=True,
)
TICKET_PRIORITY = Vocabulary(
    {"Low": ["low"], "Medium": ["medium"], "High": ["high", "urgente", "alta"]}
)
EVENT_TYPE = Vocabulary(
    {
        "product_view": ["product view"],
        "add_to_cart": ["add to cart"],
        "purchase": ["purchase"],
    },
    underscores_as_spaces=True,
)
