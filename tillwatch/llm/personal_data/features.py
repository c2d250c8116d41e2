"""Extract model features from a candidate span's format and surrounding context."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillwatch.llm.expressions import count_matches
from tillwatch.llm.personal_data.patterns import (
    KINDS,
    extract_digits,
    has_valid_octets,
    passes_luhn,
)

# Keyword prefixes that indicate each PII kind, in English, German, French and Spanish.
_CONTEXT_KEYWORDS = {
    "email": "mail|e-mail|email|contact|write|kontakt|courriel|correo",
    "ip": "ip|address|host|server|login|client|adresse|servidor",
    "card": "card|visa|mastercard|amex|credit|debit|karte|kreditkarte|carte|tarjeta",
    "phone": "phone|call|tel|tél|mobile|cell|fax|handy|móvil|llam",
    "national_id": "ssn|social security|taxpayer|national id|sécurité sociale",
    "bank_account": "iban|account|bank|transfer|konto|compte|cuenta",
    "birth_date": "born|birth|dob|geboren|geburt|naissance|né le|née le|naci",
    "secret": "password|passwd|pwd|passphrase|secret|token|api|access|auth|bearer|credential",
}

# Keyword prefixes that indicate a non-PII number or code.
_NON_PII_KEYWORDS = (
    "order|invoice|isbn|ean|sku|serial|tracking|ticket|version|release|build|commit|sha|md5|"
    "checksum|uuid|price|total|item|part|model|published|updated|timestamp|population|"
    "bestell|rechnung|commande|facture|pedido|factura"
)
_UNIT_PATTERN = r"^ ?(?:%|€|\$|(?i:usd|eur|km|kg|ms|bytes|units|views|people)\b)"

# API key and token prefixes of some well-known services.
_KEY_PREFIX_PATTERN = "^(?:A[KS]IA[A-Z0-9]{16}$|gh[pousr]_|sk[-_]|xox[abp]-|AIza|eyJ)"
_CARD_ISSUER_PATTERN = "^(?:(?:4[0-9]|5[1-5]|6[05])[0-9]{14}|3[47][0-9]{13})$"


def extract_features(candidate: Column) -> Column:
    """Return a candidate's feature vector as an array of integers."""
    kind = candidate.kind
    value = candidate.value
    after = candidate.after
    before = F.lower(candidate.before)

    def is_preceded_by(keywords: str) -> Column:
        return before.rlike(rf"(?<!\p{{L}})(?:{keywords})")

    has_kind_keyword = F.coalesce(
        *(
            F.when(kind == name, is_preceded_by(keywords))
            for name, keywords in _CONTEXT_KEYWORDS.items()
        )
    )
    format_features = (
        *(kind == name for name in KINDS),
        F.least(F.length(value), F.lit(64)),
        F.least(F.length(extract_digits(value)), F.lit(24)),
        F.least(count_matches(value, "[0-9]+"), F.lit(8)),
        value.rlike("[a-z]"),
        value.rlike("[A-Z]"),
        value.rlike("[^A-Za-z0-9]"),
        value.rlike(r"^[+(0]"),
        value.rlike(r"^(?:[0-9]{3}-[0-9]{2}|[0-9]{3}[.-][0-9]{3})[.-][0-9]{4}$"),
        value.rlike("::|^(?:[^:]++:){7}"),
        value.rlike(_KEY_PREFIX_PATTERN),
        extract_digits(value).rlike(_CARD_ISSUER_PATTERN),
        passes_luhn(value),
        has_valid_octets(value),
    )
    context_features = (
        has_kind_keyword,
        is_preceded_by(_NON_PII_KEYWORDS),
        before.rlike(r"""[:=] ?["']?\z"""),
        before.rlike(r"(?:\w|\w[/-]|[0-9][.,])\z")
        | after.rlike(r"^(?:\w|[/@-]\w|[.,][0-9])"),
        before.rlike(r"[0-9] \z") | after.rlike("^ [0-9]"),
        after.rlike(_UNIT_PATTERN),
    )
    return F.array(
        *(feature.cast("int") for feature in (*format_features, *context_features))
    )
