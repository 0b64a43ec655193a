SELECT arquivo, posicao,
       unnest(from_json(element, '{"id_produto": "VARCHAR", "nome": "VARCHAR", "categoria": "VARCHAR",
           "subcategoria": "VARCHAR", "preco": "DOUBLE", "custo": "DOUBLE", "quantidade_estoque": "BIGINT",
           "fornecedor": "VARCHAR"}')),
       regexp_replace(element ->> 'criado_em', '^(.{19}[.\d]*)$', '\1Z')::TIMESTAMPTZ AS criado_em,
       recebido_em AS carregado_em
FROM accepted_elements
WHERE entidade = 'produtos'
