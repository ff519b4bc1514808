"""A made-up notice search for tests: 120 invented notices in pages of 50.

Page 2 answers 503 on its first request and succeeds on the retry. Nothing here
is real data; the ids and agencies are invented for the test.
"""

import json

NOTICES = [
    {
        "numeroControlePNCP": f"00000000000191-1-{i:06d}/2026",
        "orgaoEntidade": {"cnpj": "00000000000191", "razaoSocial": "ÓRGÃO DE TESTE"},
        "unidadeOrgao": {"ufSigla": "SP", "municipioNome": "São Teste"},
        "dataPublicacaoPncp": "2026-10-15T10:00:00",
        "anoCompra": 2026,
        "objetoCompra": "Aquisição de material de teste",
        "modalidadeId": 8,
        "valorTotalEstimado": 100.0 + i,
    }
    for i in range(120)
]
PAGE_SIZE = 50
_CALLS = {}


def fetch(url, params, timeout):
    page = params["pagina"]
    key = (params["dataInicial"], page)
    _CALLS[key] = _CALLS.get(key, 0) + 1
    if page == 2 and _CALLS[key] == 1:
        return 503, "<html><body>Service Unavailable</body></html>"
    data = NOTICES[(page - 1) * PAGE_SIZE : page * PAGE_SIZE]
    if not data:
        return 204, ""
    total_pages = (len(NOTICES) + PAGE_SIZE - 1) // PAGE_SIZE
    return 200, json.dumps(
        {"data": data, "totalRegistros": len(NOTICES), "totalPaginas": total_pages, "numeroPagina": page,
         "paginasRestantes": total_pages - page, "empty": False},
        ensure_ascii=False,
    )


def always_failing(url, params, timeout):
    return 503, "<html>down</html>"
