-- One letter per field: s text, h smallint, i int, l bigint, f double, d date, t time.
SELECT *
FROM (VALUES
    ('10', 'header', 'isididtss'),
    ('11', 'street', 'islliisdssiddddffffffffi'),
    ('15', 'street_descriptor', 'isllsssssdddd'),
    ('21', 'blpu', 'isllisdlffffhisddddssh'),
    ('23', 'application_cross_reference', 'isllssssdddd'),
    ('24', 'lpi', 'isllssiddddisissisisslisss'),
    ('28', 'delivery_point', 'islllssssissssssssssssssddddd'),
    ('29', 'metadata', 'issssssslissdsdss'),
    ('30', 'successor', 'isllsddddl'),
    ('31', 'organisation', 'isllsssdddd'),
    ('32', 'classification', 'isllsssfdddd'),
    ('99', 'trailer', 'iildt')
) types (record_id, table_name, kinds)
