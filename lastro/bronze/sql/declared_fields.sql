-- The known fields of the landing elements.
SELECT * FROM (VALUES
    ('clientes', 'id_cliente', 'text', true), ('clientes', 'nome', 'text', true), ('clientes', 'email', 'text', true),
    ('clientes', 'telefone', 'text', false), ('clientes', 'endereco', 'text', false),
    ('clientes', 'cidade', 'text', false), ('clientes', 'estado', 'text', false), ('clientes', 'pais', 'text', false),
    ('clientes', 'data_cadastro', 'date', true), ('clientes', 'segmento_cliente', 'text', false),
    ('produtos', 'id_produto', 'text', true), ('produtos', 'nome', 'text', true),
    ('produtos', 'categoria', 'text', true), ('produtos', 'subcategoria', 'text', false),
    ('produtos', 'preco', 'double', true), ('produtos', 'custo', 'double', false),
    ('produtos', 'quantidade_estoque', 'bigint', true), ('produtos', 'fornecedor', 'text', false),
    ('produtos', 'criado_em', 'timestamp', true),
    ('transacoes', 'id_transacao', 'text', true), ('transacoes', 'id_cliente', 'text', true),
    ('transacoes', 'id_produto', 'text', true), ('transacoes', 'quantidade', 'bigint', true),
    ('transacoes', 'preco_unitario', 'double', true), ('transacoes', 'valor_total', 'double', true),
    ('transacoes', 'data_transacao', 'timestamp', true), ('transacoes', 'status', 'text', true),
    ('transacoes', 'metodo_pagamento', 'text', false)
) fields (entidade, campo, kind, required)
