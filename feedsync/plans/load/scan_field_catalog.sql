SELECT *,
       EXISTS (FROM catalog e
               WHERE e.object_id = c.object_id AND e.field_name = c.field_name AND e.pos < c.pos)
           AS shadowed,
       EXISTS (FROM mapped_fields m WHERE m.field_name = c.field_name) AS mapped
FROM catalog c
