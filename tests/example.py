"""Hand-computed 2024 exports for a small municipality. All names and amounts are synthetic."""

from pathlib import Path

COMMITTED_CSV = """Exercício;Entidade;Empenhado;Estornado;Reversão;Líquido
2024;Fundação Alfa;"1.200,00";"210,00";"10,00";"1.000,00"
2024;Órgão Beta;"500,00";"0,00";"0,00";"500,00"
2024 total;;"1.700,00";"210,00";"10,00";"1.500,00"
"""
VERIFIED_CSV = """\
Exercício;Entidade;Liquidado - Orçamento;Estornado - Orçamento;Liquidado - Restos a pagar;Líquido
2024;Fundação Alfa;"800,00";"20,00";"100,00";"880,00"
2024;Órgão Beta;"450,00";"0,00";"150,50";"600,50"
2024 total;;"1.250,00";"20,00";"250,50";"1.480,50"
"""
PAID_CSV = """Exercício;Entidade;Pago - Orçamento;Pago - Restos a pagar;Líquido
2024;Fundação Alfa;"700,00";"100,00";"800,00"
2024;Fundo Gama;"0,00";"25,25";"25,25"
2024 total;;"700,00";"125,25";"825,25"
"""
REVENUE_CSV = """ano,codigo,especificacao,subitem,previsao,arrecadacao,para_mais,para_menos
2024,11,"IMPOSTOS, TAXAS",,1000.0,1100.0,100.0,0.0
2024,11,,Renúncia,50.0,60.0,0.0,10.0
2024,7,SERVIÇOS,,300.0,200.0,0.0,100.0
"""
REPORT_PAGE = """Anexo 10 - Comparativo
CÓDIGO ESPECIFICAÇÃO PREVISÃO ARRECADAÇÃO PARA MAIS PARA MENOS
Linha solta 1,00 1,00 0,00 0,00
11 IMPOSTOS,
TAXAS 1.000,00 1.100,00 100,00 0,00
Renúncia (50,00) (60,00) 0,00 10,00
7 SERVIÇOS 300,00 200,00
0,00 100,00
TOTAL 1.250,00 1.240,00 100,00 110,00
Página 1 de 1
99 APÓS O RODAPÉ 9,00 9,00 0,00 0,00
"""
ERROR_PAGE = "<!DOCTYPE html><html><body>Sessão expirada; tente de novo</body></html>"

REVENUE_PATH = "receitas/anexo10_prev_arrec_2024.csv"
FILES = {
    "empenhadas/empenhadas 2024.csv": COMMITTED_CSV.encode("utf-8-sig"),
    "liquidadas/liquidadas_2024.csv": VERIFIED_CSV.encode("latin-1"),
    "pagas/exercício/pagas_2024.csv": PAID_CSV.replace("\n", "\r\n").encode(),
    REVENUE_PATH: REVENUE_CSV.encode(),
}


def write_tree(root: Path, files: dict[str, bytes] = FILES) -> str:
    for path, content in files.items():
        (root / path).parent.mkdir(parents=True, exist_ok=True)
        (root / path).write_bytes(content)
    return str(root)
