SELECT tensor, row_no, col_no, weight, adam_m, adam_v, adam_step, token
FROM model_weights LEFT JOIN model_vocab ON col_no = class_no AND tensor IN ('w_out', 'b_out')
WHERE model_name = 'current'
