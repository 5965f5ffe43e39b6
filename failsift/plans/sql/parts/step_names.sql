SELECT (generate_subscripts(names, 1) - 1)::INT AS step_no, unnest(names) AS step_name
FROM (SELECT ['raw', 'lower_case', 'project_label', 'e2e_token', 'project_name', 'uuid', 'ip',
              'number', 'hex', 'quoted', 'backslashes', 'white_space'] AS names)
