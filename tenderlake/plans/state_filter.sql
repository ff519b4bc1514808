-- Raw rows whose state is exactly 'SP'.
SELECT arrival_seq, numeroControlePNCP, unidadeOrgao.ufSigla AS uf FROM notice_records WHERE unidadeOrgao.ufSigla = 'SP'
