"""Lot classification rules as native Column expressions.

Each rule is a small table of keywords or patterns compiled into a ``when``
chain, ``rlike`` test or array expression, so classifying a lot never leaves
the JVM.  The keyword lists are the business vocabulary of Brazilian pawn
auction catalogs and must stay exactly as written.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lotwise.functions.text import contains_any, fold_upper, upper

# --- keyword flags, read on the upper-cased text with accents kept -----------
# Flag name -> substrings that set it.
KEYWORD_FLAGS = [
    ("contem_moeda", ["MOEDA"]),
    ("contem_barra", ["BARRA"]),
    ("contem_diamante", ["DIAMANTE"]),
    ("contem_perola", ["PÉROLA", "PEROLA"]),
    ("contem_massa", ["MASSA"]),
    ("contem_enchimento", ["ENCHIMENTO"]),
    ("contem_metal_nao_nobre", ["METAL NÃO NOBRE", "METAL NAO NOBRE"]),
    ("contem_relogio", ["RELÓGIO", "RELOGIO"]),
    ("contem_prata", ["PRATA"]),
    ("contem_platina", ["PLATINA"]),
    ("contem_ouro_baixo", ["OURO BAIXO", "OURO BRANCO BAIXO"]),
]

# Stated gold fineness: (pattern on upper-cased text, fraction); first match wins.
FINENESS_PATTERNS = [
    (r"(?U)OURO\s*999,9", 0.9999),
    (r"(?U)OURO\s*999", 0.999),
    (r"(?U)OURO\s*,?\s*986", 0.986),
    (r"(?U)OURO\s*,?\s*917", 0.917),
    (r"(?U)OURO\s*,?\s*900", 0.900),
    (r"(?U)OURO\s*,?\s*800", 0.800),
]

# Material: (substring of the folded text, label); first match wins, else 'outro'.
MATERIALS = [
    ("METAL NAO NOBRE", "metal nao nobre"),
    ("OURO BRANCO", "ouro branco"),
    ("RODINADO", "ouro rodinado"),
    ("OURO BAIXO", "ouro baixo"),
    ("OURO AMARELO", "ouro amarelo"),
    ("OURO", "ouro"),
    ("PRATA", "prata"),
    ("PLATINA", "platina"),
    ("PALADIO", "paladio"),
    ("ACO", "aco"),
    ("COBRE", "cobre"),
    ("FOLHEADO", "folheado"),
]

# Karat marks that count as gold even without the word OURO.
KARAT_WORDS = ["24K", "22K", "21K", "18K", "14K", "10K"]

# Gold purity: (label, whole-word patterns on the folded text); first match wins.
PURITY_LABELS = [
    ("999 / 24k", ["999", "24K", r"999[,.]?[0-9]*/1000"]),
    ("995", ["995"]),
    ("990", ["990"]),
    ("986", ["986"]),
    ("916 / 22k", ["916", "22K"]),
    ("900", ["900"]),
    ("875 / 21k", ["875", "21K"]),
    ("850", ["850"]),
    ("800", ["800"]),
    ("750 / 18k", ["750", "18K"]),
    ("585 / 14k", ["585", "14K"]),
    ("416 / 10k", ["416", "10K"]),
]

# Item types in priority order: (label, substrings of the folded text).
ITEM_TYPES = [
    ("moeda", ["MOEDA"]),
    ("lingote", ["LINGOTE"]),
    ("anel", ["ANEL"]),
    ("brinco", ["BRINCO"]),
    ("colar", ["COLAR"]),
    ("corrente", ["CORRENTE"]),
    ("pulseira", ["PULSEIRA"]),
    ("pendente", ["PENDENTE", "PINGENTE"]),
    ("alianca", ["ALIANCA"]),
    ("relogio", ["RELOGIO"]),
    ("tornozeleira", ["TORNOZELEIRA"]),
    ("argola", ["ARGOLA"]),
    ("broche", ["BROCHE"]),
    ("medalha", ["MEDALHA"]),
    ("par", ["PAR "]),
]
MAX_ITEM_TYPES = 3

# Gems in output order: (label, substrings of the folded text).
GEMS = [
    ("diamante", ["DIAMANTE", "BRILHANTE"]),
    ("perola", ["PEROLA"]),
    ("esmeralda", ["ESMERALDA"]),
    ("coral", ["CORAL"]),
    ("hematita", ["HEMATITA"]),
    ("pedra", ["PEDRA"]),
]
NO_GEMS = "sem gemas"

# Damage markers on the folded text.
DEFECT_WORDS = ["DEFEITO", "AMASSAD", "AVARI"]

# Reserve price bands: (exclusive upper bound, label); 'sem preco' when missing.
PRICE_BANDS = [(500, "R$0-500"), (1000, "R$500-1k"), (2000, "R$1k-2k"), (5000, "R$2k-5k"),
               (10000, "R$5k-10k"), (20000, "R$10k-20k"), (None, "R$20k+")]
NO_PRICE = "sem preco"

# Weight bands in grams: (exclusive upper bound, label); 'sem peso' when missing.
WEIGHT_BANDS = [(3, "0-3g"), (5, "3-5g"), (10, "5-10g"), (20, "10-20g"), (50, "20-50g"),
                (100, "50-100g"), (None, "100g+")]
NO_WEIGHT = "sem peso"

# Premium over reserve bands: (inclusive upper bound, label).
PREMIUM_BANDS = [(0.05, "00 <= 5%"), (0.10, "01 <= 10%"), (0.20, "02 <= 20%"),
                 (0.50, "03 <= 50%"), (1.0, "04 <= 100%"), (None, "05 > 100%")]

# Purity labels that add to the opportunity score.
HIGH_PURITY = ["999 / 24k", "995", "990", "986", "916 / 22k", "900"]
# Fineness values that add to the basic score.
SCORED_FINENESS = [0.9999, 0.999, 0.986, 0.917, 0.900]


def upper_text(descricao: Column) -> Column:
    """Upper-cased text with accents and white space kept; null is ''."""
    return upper(F.coalesce(descricao, F.lit("")))


def keyword_flags(upper: Column) -> dict:
    return {name: contains_any(upper, words) for name, words in KEYWORD_FLAGS}


def lot_kind(upper: Column) -> Column:
    flags = keyword_flags(upper)
    return (F.when(flags["contem_moeda"], "moeda")
            .when(flags["contem_barra"], "barra")
            .when(flags["contem_relogio"], "relogio")
            .otherwise("joia"))


def fineness(upper: Column) -> Column:
    expr = None
    for pattern, value in FINENESS_PATTERNS:
        cond = upper.rlike(pattern)
        expr = F.when(cond, F.lit(value)) if expr is None else expr.when(cond, F.lit(value))
    return expr.otherwise(F.lit(None).cast("double"))


def _word(pattern: str) -> str:
    return r"(?<![A-Za-z0-9_])(?:" + pattern + r")(?![A-Za-z0-9_])"


def _first_label(folded: Column, table, default: str) -> Column:
    """Label of the first (substring, label) pair found in the text, else ``default``."""
    expr = None
    for word, label in table:
        cond = folded.contains(word)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr.otherwise(default)


def _labels_joined(folded: Column, table) -> Column:
    """Labels, in table order, of which any substring occurs, joined by ', '."""
    return F.concat_ws(", ", *[F.when(contains_any(folded, words), F.lit(label))
                               for label, words in table])


def material(folded: Column) -> Column:
    return _first_label(folded, MATERIALS, "outro")


def gold_purity(folded: Column) -> Column:
    has_gold = folded.contains("OURO") | folded.rlike(_word("|".join(KARAT_WORDS)))
    expr = F.when(~has_gold, "sem ouro")
    for label, patterns in PURITY_LABELS:
        expr = expr.when(folded.rlike(_word("|".join(patterns))), label)
    return (expr.when(folded.contains("OURO BAIXO"), "ouro baixo sem teor")
            .otherwise("ouro sem teor"))


def item_type(folded: Column) -> Column:
    joined = _labels_joined(folded, ITEM_TYPES)
    # Labels hold no ', ', so the first three are everything before the third separator.
    return F.when(joined != "", F.substring_index(joined, ", ", MAX_ITEM_TYPES)).otherwise("outro")


def gem_group(folded: Column) -> Column:
    joined = _labels_joined(folded, GEMS)
    return F.when(joined != "", joined).otherwise(NO_GEMS)


def defect_status(folded: Column) -> Column:
    return F.when(contains_any(folded, DEFECT_WORDS), "com defeito").otherwise("sem defeito")


def _band(value: Column, bands, missing: str, inclusive: bool) -> Column:
    expr = F.when(value.isNull(), missing)
    for bound, label in bands:
        if bound is None:
            return expr.otherwise(label)
        cond = (value <= bound) if inclusive else (value < bound)
        expr = expr.when(cond, label)
    return expr


def _band_order(value: Column, bands) -> Column:
    expr = F.when(value.isNull(), F.lit(99))
    for i, (bound, _) in enumerate(bands, start=1):
        if bound is None:
            return expr.otherwise(F.lit(i))
        expr = expr.when(value < bound, F.lit(i))
    return expr


def price_band(valor: Column) -> Column:
    return _band(valor, PRICE_BANDS, NO_PRICE, inclusive=False)


def weight_band(peso: Column) -> Column:
    return _band(peso, WEIGHT_BANDS, NO_WEIGHT, inclusive=False)


def price_band_order(valor: Column) -> Column:
    return _band_order(valor, PRICE_BANDS)


def weight_band_order(peso: Column) -> Column:
    return _band_order(peso, WEIGHT_BANDS)


def band_order_of_label(label: Column, bands) -> Column:
    """Position 1..7 of a band label, 99 for anything else."""
    expr = None
    for i, (_, name) in enumerate(bands, start=1):
        expr = F.when(label == name, F.lit(i)) if expr is None else expr.when(label == name, F.lit(i))
    return expr.otherwise(F.lit(99))


def premium_band(premium: Column) -> Column:
    expr = None
    for bound, label in PREMIUM_BANDS:
        if bound is None:
            return expr.when(premium.isNotNull(), label)
        cond = premium <= bound
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr


def lot_features(descricao: Column, valor_minimo: Column, peso_g: Column) -> dict:
    """The seven lot features, computed from one folded copy of the description."""
    folded = fold_upper(descricao)
    return {
        "material": material(folded),
        "gold_purity": gold_purity(folded),
        "item_type": item_type(folded),
        "gem_group": gem_group(folded),
        "defect_status": defect_status(folded),
        "price_band": price_band(valor_minimo),
        "weight_band": weight_band(peso_g),
    }


# Features of a lot of which no description, price or weight is known.
UNKNOWN_LOT = {"material": "outro", "gold_purity": "sem ouro", "item_type": "outro",
               "gem_group": NO_GEMS, "defect_status": "sem defeito", "price_band": NO_PRICE,
               "weight_band": NO_WEIGHT}
FEATURE_COLUMNS = list(UNKNOWN_LOT)


def with_lot_features(df, descricao="descricao", valor="valor_minimo", peso="peso_g"):
    """Add the seven features; the description is folded once, in its own projection."""
    tmp = "__folded"
    df = df.withColumn(tmp, fold_upper(F.col(descricao)))
    f = F.col(tmp)
    return df.withColumns({
        "material": material(f),
        "gold_purity": gold_purity(f),
        "item_type": item_type(f),
        "gem_group": gem_group(f),
        "defect_status": defect_status(f),
        "price_band": price_band(F.col(valor)),
        "weight_band": weight_band(F.col(peso)),
    }).drop(tmp)
