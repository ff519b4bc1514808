"""Schemas, keys and the default business rules of the notice pipeline.

Column names and label values are the data contract of the stored tables and
stay in Portuguese; function names are English.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Raw notice as the search API sends it (the fields the pipeline reads or keeps).
AGENCY_STRUCT = T.StructType(
    [
        T.StructField("cnpj", T.StringType()),
        T.StructField("razaoSocial", T.StringType()),
        T.StructField("poderId", T.StringType()),
        T.StructField("esferaId", T.StringType()),
    ]
)
UNIT_STRUCT = T.StructType(
    [
        T.StructField("ufSigla", T.StringType()),
        T.StructField("municipioNome", T.StringType()),
        T.StructField("codigoIbge", T.StringType()),
        T.StructField("codigoUnidade", T.StringType()),
        T.StructField("nomeUnidade", T.StringType()),
    ]
)
LEGAL_STRUCT = T.StructType(
    [T.StructField("codigo", T.LongType()), T.StructField("nome", T.StringType())]
)

RAW_NOTICE_FIELDS = T.StructType(
    [
        T.StructField("numeroControlePNCP", T.StringType()),
        T.StructField("orgaoEntidade", AGENCY_STRUCT),
        T.StructField("unidadeOrgao", UNIT_STRUCT),
        T.StructField("anoCompra", T.LongType()),
        T.StructField("sequencialCompra", T.LongType()),
        T.StructField("dataPublicacaoPncp", T.StringType()),
        T.StructField("dataAtualizacao", T.StringType()),
        T.StructField("objetoCompra", T.StringType()),
        T.StructField("informacaoComplementar", T.StringType()),
        T.StructField("modalidadeId", T.LongType()),
        T.StructField("modalidadeNome", T.StringType()),
        T.StructField("situacaoCompraId", T.LongType()),
        T.StructField("situacaoCompraNome", T.StringType()),
        T.StructField("valorTotalEstimado", T.DoubleType()),
        T.StructField("valorTotalHomologado", T.DoubleType()),
        T.StructField("srp", T.BooleanType()),
        T.StructField("amparoLegal", LEGAL_STRUCT),
        T.StructField("linkSistemaOrigem", T.StringType()),
    ]
)

# A collected batch: arrival bookkeeping followed by the raw fields.
RAW_BATCH_SCHEMA = T.StructType(
    [
        T.StructField("arrival_seq", T.LongType()),
        T.StructField("batch_id", T.LongType()),
        T.StructField("collected_at", T.TimestampType()),
    ]
    + RAW_NOTICE_FIELDS.fields
)

# Lenient decoding schema for notice JSON: numbers are read as text and cast
# afterwards, so quoted numbers, decimal commas and NaN never fail a batch.
MESSAGE_RECORD_SCHEMA = T.StructType(
    [
        T.StructField("numeroControlePNCP", T.StringType()),
        T.StructField(
            "orgaoEntidade",
            T.StructType(
                [T.StructField("cnpj", T.StringType()), T.StructField("razaoSocial", T.StringType())]
            ),
        ),
        T.StructField(
            "unidadeOrgao",
            T.StructType(
                [
                    T.StructField("municipioNome", T.StringType()),
                    T.StructField("ufSigla", T.StringType()),
                ]
            ),
        ),
        T.StructField("dataPublicacaoPncp", T.StringType()),
        T.StructField("anoCompra", T.StringType()),
        T.StructField("objetoCompra", T.StringType()),
        T.StructField("modalidadeId", T.StringType()),
        T.StructField("modalidadeNome", T.StringType()),
        T.StructField("situacaoCompraId", T.StringType()),
        T.StructField("situacaoCompraNome", T.StringType()),
        T.StructField("valorTotalEstimado", T.StringType()),
    ]
)

# (raw path, flat name) pairs of the Silver table, in column order.
FLAT_FIELDS = [
    ("numeroControlePNCP", "numero_controle_pncp"),
    ("orgaoEntidade.cnpj", "cnpj_orgao"),
    ("orgaoEntidade.razaoSocial", "razao_social"),
    ("unidadeOrgao.municipioNome", "municipio_nome"),
    ("unidadeOrgao.ufSigla", "uf"),
    ("dataPublicacaoPncp", "data_publicacao_pncp"),
    ("anoCompra", "ano_compra"),
    ("objetoCompra", "objeto_compra"),
    ("modalidadeId", "modalidade_id"),
    ("modalidadeNome", "modalidade_nome"),
    ("situacaoCompraId", "situacao_id"),
    ("situacaoCompraNome", "situacao_nome"),
    ("valorTotalEstimado", "valor_total_estimado"),
]
FLAT_COLUMNS = [name for _, name in FLAT_FIELDS]
INTEGER_FLAT_COLUMNS = ["ano_compra", "modalidade_id", "situacao_id"]

SILVER_KEY = "numero_controle_pncp"
SILVER_SCHEMA = T.StructType(
    [
        T.StructField("numero_controle_pncp", T.StringType()),
        T.StructField("cnpj_orgao", T.StringType()),
        T.StructField("razao_social", T.StringType()),
        T.StructField("municipio_nome", T.StringType()),
        T.StructField("uf", T.StringType()),
        T.StructField("data_publicacao_pncp", T.StringType()),
        T.StructField("ano_compra", T.LongType()),
        T.StructField("objeto_compra", T.StringType()),
        T.StructField("modalidade_id", T.LongType()),
        T.StructField("modalidade_nome", T.StringType()),
        T.StructField("situacao_id", T.LongType()),
        T.StructField("situacao_nome", T.StringType()),
        T.StructField("valor_total_estimado", T.DoubleType()),
        T.StructField("ramo_mei", T.StringType()),
        T.StructField("data_coleta", T.TimestampType()),
    ]
)
SILVER_COLUMNS = SILVER_SCHEMA.fieldNames()
# Columns compared when deciding whether a merge changed a row (audit time excluded).
SILVER_COMPARED_COLUMNS = [c for c in SILVER_COLUMNS if c not in (SILVER_KEY, "data_coleta")]

# Business-sector rules: label, then the lower-case keywords that select it.
# Rules are tried in this order; keywords are plain substrings ("ti " keeps its space).
SECTOR_RULES = [
    ("Obras", ["obra", "constru", "reforma", "paviment", "calçament", "edificaç"]),
    ("TI", ["software", "sistema", "tecnologia", "informátic", "ti ", "suporte técnico", "hardware"]),
    ("Serviços", ["serviç", "manutenç", "limpeza", "vigilânc", "conservaç", "lavanderia", "portaria", "copeira"]),
    ("Compras", ["aquisiç", "forneciment", "material", "equipament", "produto", "compra", "item", "insumo"]),
]
SECTOR_FALLBACK = "Outros"

# Value bands: label and inclusive upper bound in BRL; the last band has no bound.
VALUE_BAND_MISSING = "Sem valor informado"
VALUE_BANDS = [
    ("Ate R$17.600", 17600.0),
    ("R$17.601 a R$80.000", 80000.0),
    ("R$80.001 a R$500.000", 500000.0),
    ("Acima de R$500.000", None),
]

# Default run parameters: waiver of tender, and the day the tables' feeds describe.
DEFAULT_MODALITY = 8
DEFAULT_DAY = "20261015"
PAGE_SIZE = 50

# Gold tables: name, grouping dimensions beyond uf, and whether the table has period labels.
GOLD_SECTOR = "gold_area_de_servico"
GOLD_STATE = "gold_estado"
GOLD_BAND = "gold_faixa_de_valor"
GOLD_STATUS = "gold_situacao"
GOLD_MONTH = "gold_por_mes"
GOLD_PERIOD_TABLES = [GOLD_SECTOR, GOLD_STATE, GOLD_BAND, GOLD_STATUS]
GOLD_TABLES = GOLD_PERIOD_TABLES + [GOLD_MONTH]

GOLD_BUNDLE_SCHEMA = T.StructType(
    [
        T.StructField("table", T.StringType()),
        T.StructField("periodo_inicio", T.StringType()),
        T.StructField("periodo_fim", T.StringType()),
        T.StructField("uf", T.StringType()),
        T.StructField("ano", T.IntegerType()),
        T.StructField("mes", T.IntegerType()),
        T.StructField("ramo_mei", T.StringType()),
        T.StructField("faixa_valor", T.StringType()),
        T.StructField("situacao_nome", T.StringType()),
        T.StructField("total_contratacoes", T.LongType()),
        T.StructField("valor_total", T.DoubleType()),
        T.StructField("valor_maximo", T.DoubleType()),
        T.StructField("orgaos_distintos", T.LongType()),
        T.StructField("data_atualizacao", T.TimestampType()),
    ]
)
GOLD_BUNDLE_COLUMNS = GOLD_BUNDLE_SCHEMA.fieldNames()
GOLD_BUNDLE_KEY = ["table", "periodo_inicio", "periodo_fim", "uf", "ano", "mes", "ramo_mei", "faixa_valor", "situacao_nome"]
