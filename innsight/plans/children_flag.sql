-- Children flag per booking.
SELECT id, hotel_id, srch_children_cnt, CASE WHEN srch_children_cnt > 0 THEN 'Yes' ELSE 'No' END AS with_children FROM bookings
