-- The stream's final PO snapshot equals the batch merge.
SELECT * FROM {{promise_update_apply}} a
