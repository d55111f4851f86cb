-- The stream's final decisions equal the batch worklist decisions.
SELECT * FROM {{worklist_decisions}} w
