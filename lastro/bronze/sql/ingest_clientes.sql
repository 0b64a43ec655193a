SELECT arquivo, posicao,
       unnest(from_json(element, '{"id_cliente": "VARCHAR", "nome": "VARCHAR", "email": "VARCHAR",
           "telefone": "VARCHAR", "endereco": "VARCHAR", "cidade": "VARCHAR", "estado": "VARCHAR", "pais": "VARCHAR",
           "data_cadastro": "DATE", "segmento_cliente": "VARCHAR"}')),
       recebido_em AS carregado_em
FROM accepted_elements
WHERE entidade = 'clientes'
