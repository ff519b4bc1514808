-- Raw rows of the waiver-of-tender method.
SELECT arrival_seq, numeroControlePNCP, modalidadeId, modalidadeNome FROM notice_records WHERE modalidadeId = 8
