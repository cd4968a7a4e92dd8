-- Every raw click record with its UTC day of arrival.
SELECT *, make_timestamp(epoch_us(arrived_at))::DATE AS arrival_date FROM clickstream
