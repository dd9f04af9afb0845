SELECT DISTINCT md5(json_object('make', make, 'model', model, 'ev_type_short', ev_type_short)) AS model_key,
       make, model, ev_type_short
FROM ${registrations_fact}
